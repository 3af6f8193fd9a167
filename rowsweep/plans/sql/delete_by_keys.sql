-- Invoices flagged deleted when their customer is a sample account.
SELECT id, customer_id, coalesce(customer_id IN (SELECT id FROM accounts WHERE name LIKE '%3'), false) AS deleted FROM invoices
