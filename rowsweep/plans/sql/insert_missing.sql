-- The listing table after adding DMN products to DefaultShop where absent.
WITH shop AS (SELECT min(id) AS id FROM shops WHERE name = 'DefaultShop'),
cand AS (
    SELECT DISTINCT (SELECT id FROM shop) AS fk_shop_id, c.id AS fk_item_id FROM catalog_items c
    WHERE c.article_number LIKE 'DMN%' AND (SELECT id FROM shop) IS NOT NULL
),
fresh AS (
    SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM shop_items i WHERE i.fk_shop_id = cand.fk_shop_id AND i.fk_item_id = cand.fk_item_id)
)
SELECT id, fk_item_id, fk_shop_id, order_by FROM shop_items
UNION ALL
SELECT (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT sha256(concat_ws(chr(1), 'shop_item', coalesce(CAST(fk_shop_id AS VARCHAR), chr(0)), coalesce(CAST(fk_item_id AS VARCHAR), chr(0)))) AS h)) AS id, fk_item_id, fk_shop_id, CAST(NULL AS INT) AS order_by FROM fresh
