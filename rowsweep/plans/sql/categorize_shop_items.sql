-- Links that put the default shop's listings in the category General and do not exist yet.
WITH c AS (
    SELECT min(category_id) AS id FROM catalogue_side_rows
    WHERE table_name = 'shop_item_category' AND category_name = 'General' HAVING count(*) = 1 AND min(category_id) IS NOT NULL
),
unique_item AS (SELECT min(id) AS id, article_number FROM catalog_items WHERE article_number IS NOT NULL GROUP BY 2 HAVING count(*) = 1)
SELECT l.id AS fk_shop_item_id, c.id AS fk_category_id, u.article_number
FROM shop_items l JOIN unique_item u ON u.id = l.fk_item_id, c
WHERE l.fk_shop_id IN (SELECT id FROM shops WHERE name = 'DefaultShop') AND NOT EXISTS (
    SELECT 1 FROM catalogue_side_rows s
    WHERE s.table_name = 'shop_item_shop_item_category' AND s.fk_shop_item_id = l.id AND s.fk_category_id = c.id
)
