-- Payments flagged deleted by the first payment rule that reaches them.
WITH inv AS (SELECT id, reference_number FROM invoices WHERE customer_id IN (SELECT id FROM accounts WHERE name LIKE '%3')),
paid_on AS (SELECT id FROM payments WHERE fk_invoice_id IN (SELECT id FROM inv)),
f AS (
    SELECT id,
        coalesce(fk_invoice_id IN (SELECT id FROM inv), false) AS r1,
        coalesce(new_invoice_id IN (SELECT id FROM inv), false) AS r2,
        coalesce(fk_invoice_id IS NULL AND fk_original_payment_id IN (SELECT id FROM paid_on), false) AS r3
    FROM payments
)
SELECT id, r1 OR r2 OR r3 AS deleted, CASE WHEN r1 THEN 'invoice' WHEN r2 THEN 'moved' WHEN r3 THEN 'reversal' END AS reason FROM f
