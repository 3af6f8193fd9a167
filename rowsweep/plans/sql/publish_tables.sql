-- Rows published per table.
SELECT 'accounts' AS table_name, count(*) AS rows FROM accounts
UNION ALL SELECT 'logins' AS table_name, count(*) AS rows FROM logins
UNION ALL SELECT 'invoices' AS table_name, count(*) AS rows FROM invoices
