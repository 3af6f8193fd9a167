-- Rows of each table before and after two rounds of retiring products and listing the others.
WITH holder AS (SELECT article_number, min(id) AS id FROM catalog_items WHERE article_number IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
retired AS (SELECT id FROM holder WHERE substr(article_number, 4, 1) = '-' AND article_number LIKE '%1'),
shop AS (SELECT id FROM shops WHERE name = 'DefaultShop'),
n AS (
    SELECT (SELECT count(*) FROM catalog_items) AS items, (SELECT count(*) FROM retired) AS items_gone,
        (SELECT count(*) FROM shop_items) AS links, (SELECT count(*) FROM shop_items WHERE fk_item_id IN (FROM retired)) AS links_gone,
        (SELECT count(*) FROM shops) AS shops, CASE WHEN (SELECT count(*) FROM shop) = 0 THEN 1 ELSE 0 END AS new_shops,
        (SELECT count(*) FROM holder WHERE id NOT IN (FROM retired) AND id NOT IN (
            SELECT fk_item_id FROM shop_items WHERE fk_shop_id IN (FROM shop))) AS new_links
),
runs AS (SELECT unnest(range(1, 5))::INT AS run),
rows_of AS (
    SELECT run, 'catalog_items' AS table_name, CASE WHEN run = 1 THEN items ELSE items - items_gone END AS rows_before,
        CASE WHEN run = 1 THEN items_gone ELSE 0 END AS rows_deleted, 0 AS rows_added FROM runs, n
    UNION ALL
    SELECT run, 'shop_items', CASE run WHEN 1 THEN links WHEN 2 THEN links - links_gone ELSE links - links_gone + new_links END,
        CASE WHEN run = 1 THEN links_gone ELSE 0 END, CASE WHEN run = 2 THEN new_links ELSE 0 END FROM runs, n
    UNION ALL
    SELECT run, 'shops', CASE WHEN run < 3 THEN shops ELSE shops + new_shops END, 0, CASE WHEN run = 2 THEN new_shops ELSE 0 END FROM runs, n
)
SELECT *, rows_before - rows_deleted + rows_added AS rows_after FROM rows_of
