-- Rows and columns read per table.
SELECT 'accounts' AS table_name, count(*) AS rows, 10 AS columns FROM accounts
UNION ALL SELECT 'account_addresses' AS table_name, count(*) AS rows, 5 AS columns FROM account_addresses
UNION ALL SELECT 'logins' AS table_name, count(*) AS rows, 3 AS columns FROM logins
UNION ALL SELECT 'service_nodes' AS table_name, count(*) AS rows, 6 AS columns FROM service_nodes
UNION ALL SELECT 'account_options' AS table_name, count(*) AS rows, 6 AS columns FROM account_options
UNION ALL SELECT 'invoices' AS table_name, count(*) AS rows, 8 AS columns FROM invoices
UNION ALL SELECT 'payments' AS table_name, count(*) AS rows, 7 AS columns FROM payments
UNION ALL SELECT 'payment_transactions' AS table_name, count(*) AS rows, 6 AS columns FROM payment_transactions
UNION ALL SELECT 'catalog_items' AS table_name, count(*) AS rows, 5 AS columns FROM catalog_items
UNION ALL SELECT 'shops' AS table_name, count(*) AS rows, 9 AS columns FROM shops
UNION ALL SELECT 'shop_items' AS table_name, count(*) AS rows, 4 AS columns FROM shop_items
UNION ALL SELECT 'account_changes' AS table_name, count(*) AS rows, 7 AS columns FROM account_changes
