-- Kept rows that still point at rows the sample purge deletes, per reference column.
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
kept_accounts AS (SELECT * FROM accounts EXCEPT ALL SELECT * FROM del_accounts),
kept_account_addresses AS (SELECT * FROM account_addresses EXCEPT ALL SELECT * FROM del_account_addresses),
kept_logins AS (SELECT * FROM logins EXCEPT ALL SELECT * FROM del_logins),
kept_service_nodes AS (SELECT * FROM service_nodes EXCEPT ALL SELECT * FROM del_service_nodes),
kept_account_options AS (SELECT * FROM account_options EXCEPT ALL SELECT * FROM del_account_options),
kept_invoices AS (SELECT * FROM invoices EXCEPT ALL SELECT * FROM del_invoices),
kept_payments AS (SELECT * FROM payments EXCEPT ALL SELECT * FROM del_payments),
kept_payment_transactions AS (SELECT * FROM payment_transactions EXCEPT ALL SELECT * FROM del_payment_transactions)
SELECT 'accounts' AS table_name, 'fk_parent_account_id' AS column_name, (SELECT count(*) FROM kept_accounts WHERE fk_parent_account_id IN (SELECT id FROM del_accounts)) AS orphan_rows
UNION ALL SELECT 'accounts' AS table_name, 'fk_main_address_id' AS column_name, (SELECT count(*) FROM kept_accounts WHERE fk_main_address_id IN (SELECT id FROM del_account_addresses)) AS orphan_rows
UNION ALL SELECT 'accounts' AS table_name, 'fk_billing_address_id' AS column_name, (SELECT count(*) FROM kept_accounts WHERE fk_billing_address_id IN (SELECT id FROM del_account_addresses)) AS orphan_rows
UNION ALL SELECT 'accounts' AS table_name, 'fk_shipping_address_id' AS column_name, (SELECT count(*) FROM kept_accounts WHERE fk_shipping_address_id IN (SELECT id FROM del_account_addresses)) AS orphan_rows
UNION ALL SELECT 'logins' AS table_name, 'fk_account_id' AS column_name, (SELECT count(*) FROM kept_logins WHERE lower(fk_account_id) IN (SELECT lower(id) FROM del_accounts)) AS orphan_rows
UNION ALL SELECT 'service_nodes' AS table_name, 'parent_id' AS column_name, (SELECT count(*) FROM kept_service_nodes WHERE parent_id IN (SELECT lid FROM del_service_nodes)) AS orphan_rows
UNION ALL SELECT 'account_options' AS table_name, 'fk_subaccount_options_id' AS column_name, (SELECT count(*) FROM kept_account_options WHERE fk_subaccount_options_id IN (SELECT id FROM del_account_options)) AS orphan_rows
UNION ALL SELECT 'invoices' AS table_name, 'customer_id' AS column_name, (SELECT count(*) FROM kept_invoices WHERE customer_id IN (SELECT id FROM del_accounts)) AS orphan_rows
UNION ALL SELECT 'payments' AS table_name, 'fk_invoice_id' AS column_name, (SELECT count(*) FROM kept_payments WHERE fk_invoice_id IN (SELECT id FROM del_invoices)) AS orphan_rows
UNION ALL SELECT 'payments' AS table_name, 'new_invoice_id' AS column_name, (SELECT count(*) FROM kept_payments WHERE new_invoice_id IN (SELECT id FROM del_invoices)) AS orphan_rows
UNION ALL SELECT 'payments' AS table_name, 'fk_original_payment_id' AS column_name, (SELECT count(*) FROM kept_payments WHERE fk_original_payment_id IN (SELECT id FROM del_payments)) AS orphan_rows
