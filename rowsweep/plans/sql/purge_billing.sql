-- Billing namespace purge of the sample accounts: rows deleted and kept.
WITH RECURSIVE
acc AS (
    SELECT min(a.id) AS id FROM accounts a WHERE a.name LIKE '%3' GROUP BY a.name HAVING count(*) = 1
),
chain(id, path) AS (
    SELECT o.id, [o.id] FROM accounts a JOIN account_options o ON o.id = a.fk_account_options_id
    WHERE a.id IN (SELECT id FROM acc)
    UNION ALL
    SELECT o.id, list_append(c.path, o.id) FROM chain c
    JOIN account_options cur ON cur.id = c.id
    JOIN account_options o ON o.id = cur.fk_subaccount_options_id
    WHERE NOT list_contains(c.path, o.id)
),
inv AS (SELECT id, reference_number FROM invoices WHERE customer_id IN (SELECT id FROM acc)),
paid_on AS (SELECT id FROM payments WHERE fk_invoice_id IN (SELECT id FROM inv)),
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
SELECT 'account_options' AS table_name, (SELECT count(*) FROM del_account_options) AS rows_deleted, (SELECT count(*) FROM account_options) - (SELECT count(*) FROM del_account_options) AS rows_kept
UNION ALL SELECT 'invoices' AS table_name, (SELECT count(*) FROM del_invoices) AS rows_deleted, (SELECT count(*) FROM invoices) - (SELECT count(*) FROM del_invoices) AS rows_kept
UNION ALL SELECT 'payments' AS table_name, (SELECT count(*) FROM del_payments) AS rows_deleted, (SELECT count(*) FROM payments) - (SELECT count(*) FROM del_payments) AS rows_kept
UNION ALL SELECT 'payment_transactions' AS table_name, (SELECT count(*) FROM del_payment_transactions) AS rows_deleted, (SELECT count(*) FROM payment_transactions) - (SELECT count(*) FROM del_payment_transactions) AS rows_kept
