-- Payments flagged deleted when they pay an invoice of a sample account.
SELECT id, coalesce(fk_invoice_id IN (SELECT id FROM (SELECT id, reference_number FROM invoices WHERE customer_id IN (SELECT id FROM accounts WHERE name LIKE '%3'))), false) AS deleted FROM payments
