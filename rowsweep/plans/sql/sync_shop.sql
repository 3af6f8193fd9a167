-- New DefaultShop listings: unique unlisted products numbered after the highest position.
WITH products AS (SELECT article_number, min(id) AS id FROM catalog_items WHERE article_number IS NOT NULL GROUP BY article_number HAVING count(*) = 1),
shop AS (
    SELECT id FROM shops WHERE name = 'DefaultShop'
    UNION ALL SELECT (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT sha256(concat_ws(chr(1), 'shop', coalesce(CAST('DefaultShop' AS VARCHAR), chr(0)))) AS h)) WHERE NOT EXISTS (SELECT 1 FROM shops WHERE name = 'DefaultShop')
),
tops AS (SELECT s.id AS fk_shop_id, coalesce(max(i.order_by), 0) AS m FROM shop s LEFT JOIN shop_items i ON i.fk_shop_id = s.id GROUP BY s.id),
cand AS (
    SELECT t.fk_shop_id, p.id AS fk_item_id, p.article_number, t.m FROM tops t, products p
    WHERE NOT EXISTS (SELECT 1 FROM shop_items i WHERE i.fk_shop_id = t.fk_shop_id AND i.fk_item_id = p.id)
)
SELECT article_number, fk_item_id, CAST(m + row_number() OVER (PARTITION BY fk_shop_id ORDER BY article_number) AS INT) AS order_by FROM cand
