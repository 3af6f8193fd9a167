-- Gateway transactions flagged deleted when a type '1' reference names a sample account's invoice.
SELECT id, coalesce(transaction_reference_type = '1' AND transaction_reference IN (SELECT reference_number FROM (SELECT id, reference_number FROM invoices WHERE customer_id IN (SELECT id FROM accounts WHERE name LIKE '%3')) WHERE reference_number IS NOT NULL), false) AS deleted
FROM payment_transactions
