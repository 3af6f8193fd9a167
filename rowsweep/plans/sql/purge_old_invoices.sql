-- Retention purge of invoices dated before 2024-07-01: rows deleted and kept.
WITH inv AS (SELECT id, reference_number FROM invoices WHERE invoice_date < TIMESTAMP '2024-07-01 00:00:00'),
paid_on AS (SELECT id FROM payments WHERE fk_invoice_id IN (SELECT id FROM inv)),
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
SELECT 'invoices' AS table_name, (SELECT count(*) FROM del_invoices) AS rows_deleted, (SELECT count(*) FROM invoices) - (SELECT count(*) FROM del_invoices) AS rows_kept
UNION ALL SELECT 'payments' AS table_name, (SELECT count(*) FROM del_payments) AS rows_deleted, (SELECT count(*) FROM payments) - (SELECT count(*) FROM del_payments) AS rows_kept
UNION ALL SELECT 'payment_transactions' AS table_name, (SELECT count(*) FROM del_payment_transactions) AS rows_deleted, (SELECT count(*) FROM payment_transactions) - (SELECT count(*) FROM del_payment_transactions) AS rows_kept
