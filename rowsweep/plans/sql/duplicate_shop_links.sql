-- Products listed more than once in one shop, with their distinct positions.
SELECT fk_shop_id, fk_item_id, count(*) AS links,
    coalesce(list_sort(list(DISTINCT order_by) FILTER (WHERE order_by IS NOT NULL)), []) AS positions
FROM shop_items GROUP BY 1, 2 HAVING count(*) >= 2
