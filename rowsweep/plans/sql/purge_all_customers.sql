-- Rows deleted and kept per table after purging every account except the provider's root.
WITH RECURSIVE
seeds AS (SELECT name AS key, id FROM accounts WHERE name IS NOT NULL AND name <> '100000'),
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
)
SELECT 'accounts' AS table_name, (SELECT count(*) FROM del_accounts) AS rows_deleted, (SELECT count(*) FROM accounts) - (SELECT count(*) FROM del_accounts) AS rows_kept
UNION ALL SELECT 'account_addresses' AS table_name, (SELECT count(*) FROM del_account_addresses) AS rows_deleted, (SELECT count(*) FROM account_addresses) - (SELECT count(*) FROM del_account_addresses) AS rows_kept
UNION ALL SELECT 'logins' AS table_name, (SELECT count(*) FROM del_logins) AS rows_deleted, (SELECT count(*) FROM logins) - (SELECT count(*) FROM del_logins) AS rows_kept
UNION ALL SELECT 'service_nodes' AS table_name, (SELECT count(*) FROM del_service_nodes) AS rows_deleted, (SELECT count(*) FROM service_nodes) - (SELECT count(*) FROM del_service_nodes) AS rows_kept
UNION ALL SELECT 'account_options' AS table_name, (SELECT count(*) FROM del_account_options) AS rows_deleted, (SELECT count(*) FROM account_options) - (SELECT count(*) FROM del_account_options) AS rows_kept
UNION ALL SELECT 'invoices' AS table_name, (SELECT count(*) FROM del_invoices) AS rows_deleted, (SELECT count(*) FROM invoices) - (SELECT count(*) FROM del_invoices) AS rows_kept
UNION ALL SELECT 'payments' AS table_name, (SELECT count(*) FROM del_payments) AS rows_deleted, (SELECT count(*) FROM payments) - (SELECT count(*) FROM del_payments) AS rows_kept
UNION ALL SELECT 'payment_transactions' AS table_name, (SELECT count(*) FROM del_payment_transactions) AS rows_deleted, (SELECT count(*) FROM payment_transactions) - (SELECT count(*) FROM del_payment_transactions) AS rows_kept
