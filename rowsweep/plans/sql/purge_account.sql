-- Account namespace purge of the sample accounts: rows deleted and kept.
WITH RECURSIVE
acc AS (
    SELECT min(a.id) AS id FROM accounts a WHERE a.name LIKE '%3' GROUP BY a.name HAVING count(*) = 1
),
addr AS (
    SELECT fk_main_address_id AS id FROM accounts WHERE id IN (SELECT id FROM acc)
    UNION SELECT fk_billing_address_id FROM accounts WHERE id IN (SELECT id FROM acc)
    UNION SELECT fk_shipping_address_id FROM accounts WHERE id IN (SELECT id FROM acc)
),
del_accounts AS (SELECT * FROM accounts WHERE id IN (SELECT id FROM acc)),
del_logins AS (SELECT * FROM logins WHERE lower(fk_account_id) IN (SELECT lower(id) FROM acc)),
del_account_addresses AS (SELECT * FROM account_addresses WHERE id IN (SELECT id FROM addr WHERE id IS NOT NULL))
SELECT 'accounts' AS table_name, (SELECT count(*) FROM del_accounts) AS rows_deleted, (SELECT count(*) FROM accounts) - (SELECT count(*) FROM del_accounts) AS rows_kept
UNION ALL SELECT 'logins' AS table_name, (SELECT count(*) FROM del_logins) AS rows_deleted, (SELECT count(*) FROM logins) - (SELECT count(*) FROM del_logins) AS rows_kept
UNION ALL SELECT 'account_addresses' AS table_name, (SELECT count(*) FROM del_account_addresses) AS rows_deleted, (SELECT count(*) FROM account_addresses) - (SELECT count(*) FROM del_account_addresses) AS rows_kept
