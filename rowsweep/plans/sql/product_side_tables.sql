-- Side rows that a product purge deletes and keeps, per table.
WITH p AS (
    SELECT min(id) AS id FROM catalog_items WHERE article_number IS NOT NULL
    GROUP BY article_number
    HAVING count(*) = 1 AND substr(article_number, 4, 1) = '-' AND article_number LIKE '%1'
),
s AS (SELECT * FROM catalogue_side_rows),
period AS (SELECT id FROM s WHERE table_name = 'renewal_period' AND fk_item_id IN (FROM p)),
counter AS (SELECT id FROM s WHERE table_name = 'counter_type' AND fk_item_id IN (FROM p)),
bounds AS (SELECT id FROM s WHERE table_name = 'counter_range' AND fk_counter_type_id IN (FROM counter)),
listing AS (SELECT id FROM shop_items WHERE fk_item_id IN (FROM p)),
marked AS (
    SELECT table_name, coalesce(CASE table_name
        WHEN 'counter_range' THEN fk_counter_type_id IN (FROM counter)
        WHEN 'shop_item_shop_item_category' THEN fk_shop_item_id IN (FROM listing)
        WHEN 'item_price' THEN coalesce(fk_item_id IN (FROM p), false) OR coalesce(fk_renewal_period_id IN (FROM period), false)
            OR coalesce(fk_counter_range_id IN (FROM bounds), false)
        ELSE fk_item_id IN (FROM p) END, false) AS gone
    FROM s WHERE table_name <> 'shop_item_category'
)
SELECT table_name, count(*) FILTER (gone) AS rows_deleted, count(*) FILTER (NOT gone) AS rows_kept FROM marked GROUP BY 1
