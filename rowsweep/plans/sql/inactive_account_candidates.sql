-- Closed accounts with no change since 2026-12-01 and no open invoice.
SELECT a.name AS key, a.id, (SELECT max(ts) FROM account_changes c WHERE c.account_id = a.id) AS last_change
FROM accounts a
WHERE a.status = 'closed' AND a.name IS NOT NULL AND a.name <> '100000'
  AND NOT EXISTS (SELECT 1 FROM account_changes c WHERE c.account_id = a.id AND c.ts >= TIMESTAMP '2026-12-01 00:00:00')
  AND NOT EXISTS (SELECT 1 FROM invoices v WHERE v.customer_id = a.id AND v.status = 'open')
