-- What a customer purge deletes and keeps under each profile.
WITH RECURSIVE
seeds AS (SELECT n.key, CASE WHEN count(a.id) = 1 THEN min(a.id) END AS id FROM (SELECT DISTINCT name AS key FROM accounts WHERE name LIKE '%3') n LEFT JOIN accounts a ON a.name = n.key GROUP BY n.key),
seed_keys_held AS (
    SELECT s.key, count(a.id) AS holders FROM (SELECT DISTINCT key FROM seeds WHERE key IS NOT NULL) s
    LEFT JOIN accounts a ON a.name = s.key GROUP BY s.key
),
tree(lid, fk_sid, owner, level) AS (
    SELECT n.lid, n.fk_sid, n.fk_account_id, 0 FROM service_nodes n
    WHERE n.parent_id IS NULL AND n.fk_account_id IN (SELECT key FROM seeds)
    UNION ALL
    SELECT c.lid, c.fk_sid, c.fk_account_id, t.level + 1 FROM service_nodes c
    JOIN tree t ON c.parent_id = t.lid AND c.fk_account_id = t.owner
),
refused AS (
    SELECT DISTINCT owner AS key FROM tree WHERE fk_sid IS NULL
    UNION SELECT key FROM seed_keys_held WHERE holders > 1
),
good AS (SELECT * FROM seeds WHERE key IS NULL OR key NOT IN (SELECT key FROM refused)),
acc AS (SELECT DISTINCT id FROM good WHERE id IS NOT NULL),
nodes AS (SELECT lid FROM tree WHERE owner IN (SELECT key FROM good WHERE key IS NOT NULL)),
chain(id, path) AS (
    SELECT o.id, [o.id] FROM accounts a JOIN account_options o ON o.id = a.fk_account_options_id
    WHERE a.id IN (SELECT id FROM acc)
    UNION ALL
    SELECT o.id, list_append(c.path, o.id) FROM chain c
    JOIN account_options cur ON cur.id = c.id
    JOIN account_options o ON o.id = cur.fk_subaccount_options_id
    WHERE NOT list_contains(c.path, o.id)
),
addr AS (
    SELECT fk_main_address_id AS id FROM accounts WHERE id IN (SELECT id FROM acc)
    UNION SELECT fk_billing_address_id FROM accounts WHERE id IN (SELECT id FROM acc)
    UNION SELECT fk_shipping_address_id FROM accounts WHERE id IN (SELECT id FROM acc)
),
inv AS (SELECT id, reference_number FROM invoices WHERE customer_id IN (SELECT id FROM acc)),
paid_on AS (SELECT id FROM payments WHERE fk_invoice_id IN (SELECT id FROM inv)),
del_accounts AS (SELECT * FROM accounts WHERE id IN (SELECT id FROM acc)),
del_logins AS (SELECT * FROM logins WHERE lower(fk_account_id) IN (SELECT lower(id) FROM acc)),
del_account_addresses AS (SELECT * FROM account_addresses WHERE id IN (SELECT id FROM addr WHERE id IS NOT NULL)),
del_service_nodes AS (SELECT * FROM service_nodes WHERE lid IN (SELECT lid FROM nodes)),
del_account_options AS (SELECT * FROM account_options WHERE id IN (SELECT id FROM chain)),
del_invoices AS (SELECT * FROM invoices WHERE id IN (SELECT id FROM inv)),
del_payments AS (
    SELECT * FROM payments WHERE fk_invoice_id IN (SELECT id FROM inv)
    OR new_invoice_id IN (SELECT id FROM inv)
    OR (fk_invoice_id IS NULL AND fk_original_payment_id IN (SELECT id FROM paid_on))
),
del_payment_transactions AS (
    SELECT * FROM payment_transactions WHERE transaction_reference_type = '1'
    AND transaction_reference IN (SELECT reference_number FROM inv WHERE reference_number IS NOT NULL)
),
user_row AS (SELECT id, user_name FROM user_side_rows WHERE table_name = 'users'),
role AS (SELECT id, user_id FROM user_side_rows WHERE table_name = 'users_roles'),
named AS (
    SELECT 'pg' AS profile, id FROM user_row WHERE user_name IN (SELECT username FROM del_logins)
    UNION ALL
    SELECT 'tsql', id FROM user_row WHERE lower(rtrim(user_name, ' ')) IN (SELECT lower(rtrim(username, ' ')) FROM del_logins)
),
sizes AS (
    SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS n, (SELECT count(*) FROM del_accounts) AS d
    UNION ALL
    SELECT 'account_addresses' AS table_name, (SELECT count(*) FROM account_addresses) AS n, (SELECT count(*) FROM del_account_addresses) AS d
    UNION ALL
    SELECT 'logins' AS table_name, (SELECT count(*) FROM logins) AS n, (SELECT count(*) FROM del_logins) AS d
    UNION ALL
    SELECT 'service_nodes' AS table_name, (SELECT count(*) FROM service_nodes) AS n, (SELECT count(*) FROM del_service_nodes) AS d
    UNION ALL
    SELECT 'account_options' AS table_name, (SELECT count(*) FROM account_options) AS n, (SELECT count(*) FROM del_account_options) AS d
    UNION ALL
    SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices) AS n, (SELECT count(*) FROM del_invoices) AS d
    UNION ALL
    SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS n, (SELECT count(*) FROM del_payments) AS d
    UNION ALL
    SELECT 'payment_transactions' AS table_name, (SELECT count(*) FROM payment_transactions) AS n, (SELECT count(*) FROM del_payment_transactions) AS d
),
profiles AS (SELECT unnest(['tsql', 'pg']) AS profile),
counted AS (
    SELECT profile, table_name, n, CASE WHEN table_name = 'account_options' AND profile = 'pg' THEN 0 ELSE d END AS d FROM profiles, sizes
    UNION ALL
    SELECT profile, 'users', (SELECT count(*) FROM user_row), (SELECT count(*) FROM named u WHERE u.profile = p.profile) FROM profiles p
    UNION ALL
    SELECT profile, 'users_roles', (SELECT count(*) FROM role),
        (SELECT count(*) FROM role r JOIN named u ON u.id = r.user_id WHERE u.profile = p.profile)
    FROM profiles p
)
SELECT profile, table_name, d AS rows_deleted, n - d AS rows_kept FROM counted
