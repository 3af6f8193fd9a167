-- Addresses deleted with the sample accounts, and whether another account names them.
WITH seed AS (SELECT id FROM accounts WHERE name LIKE '%3'),
gone AS (
    SELECT fk_main_address_id AS id FROM accounts WHERE id IN (SELECT id FROM seed)
    UNION SELECT fk_billing_address_id FROM accounts WHERE id IN (SELECT id FROM seed)
    UNION SELECT fk_shipping_address_id FROM accounts WHERE id IN (SELECT id FROM seed)
),
used AS (
    SELECT fk_main_address_id AS id FROM accounts WHERE id NOT IN (SELECT id FROM seed)
    UNION SELECT fk_billing_address_id FROM accounts WHERE id NOT IN (SELECT id FROM seed)
    UNION SELECT fk_shipping_address_id FROM accounts WHERE id NOT IN (SELECT id FROM seed)
)
SELECT id, coalesce(id IN (SELECT id FROM gone WHERE id IS NOT NULL), false) AS deleted,
    coalesce(id IN (SELECT id FROM used WHERE id IS NOT NULL), false) AS shared FROM account_addresses
