-- Purge of every product with an article number: rows deleted and kept.
WITH items AS (SELECT id FROM catalog_items WHERE article_number IS NOT NULL),
del_catalog_items AS (SELECT * FROM catalog_items WHERE id IN (SELECT id FROM items)),
del_shop_items AS (SELECT * FROM shop_items WHERE fk_item_id IN (SELECT id FROM items))
SELECT 'catalog_items' AS table_name, (SELECT count(*) FROM del_catalog_items) AS rows_deleted, (SELECT count(*) FROM catalog_items) - (SELECT count(*) FROM del_catalog_items) AS rows_kept
UNION ALL SELECT 'shop_items' AS table_name, (SELECT count(*) FROM del_shop_items) AS rows_deleted, (SELECT count(*) FROM shop_items) - (SELECT count(*) FROM del_shop_items) AS rows_kept
