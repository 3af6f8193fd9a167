-- The shops table after upserting two shops by exact name.
WITH src AS (
    SELECT v.name, (SELECT min(id) FROM accounts WHERE name = '100001') AS fk_reseller_id
    FROM (VALUES ('DefaultShop'), ('Spring Promo')) v(name)
)
SELECT * FROM shops WHERE name NOT IN (SELECT name FROM src)
UNION ALL
SELECT s.id, src.fk_reseller_id, true AS default_shop, s.name AS name, TIMESTAMP '2016-01-01 00:00:00' AS active_from, TIMESTAMP '2066-01-01 00:00:00' AS active_to, TIMESTAMP '2016-03-15 00:00:00' AS created_time, TIMESTAMP '2016-03-15 00:00:00' AS last_update_time, false AS deleted FROM shops s JOIN src ON s.name = src.name
UNION ALL
SELECT (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT sha256(concat_ws(chr(1), 'shop', coalesce(CAST(src.name AS VARCHAR), chr(0)))) AS h)) AS id, src.fk_reseller_id, true AS default_shop, src.name AS name, TIMESTAMP '2016-01-01 00:00:00' AS active_from, TIMESTAMP '2066-01-01 00:00:00' AS active_to, TIMESTAMP '2016-03-15 00:00:00' AS created_time, TIMESTAMP '2016-03-15 00:00:00' AS last_update_time, false AS deleted FROM src WHERE name NOT IN (SELECT name FROM shops)
