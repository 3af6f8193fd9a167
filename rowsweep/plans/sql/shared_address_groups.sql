-- Accounts connected through shared addresses, grouped by component.
WITH RECURSIVE links AS (
    SELECT DISTINCT id, addr FROM (
        SELECT id, unnest([fk_main_address_id, fk_billing_address_id, fk_shipping_address_id]) AS addr FROM accounts
    ) WHERE addr IS NOT NULL
),
e AS (SELECT DISTINCT x.id AS a, y.id AS b FROM links x JOIN links y ON x.addr = y.addr),
r(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a)
SELECT a AS id, min(b) AS group_id, count(DISTINCT b) AS group_size FROM r GROUP BY a HAVING count(DISTINCT b) >= 2
