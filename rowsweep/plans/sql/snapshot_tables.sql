-- Rows copied per table into snapshot 2026-07-24_11.
SELECT '2026-07-24_11' AS label, 'accounts' AS table_name, count(*) AS rows FROM accounts
UNION ALL SELECT '2026-07-24_11' AS label, 'account_addresses' AS table_name, count(*) AS rows FROM account_addresses
UNION ALL SELECT '2026-07-24_11' AS label, 'logins' AS table_name, count(*) AS rows FROM logins
UNION ALL SELECT '2026-07-24_11' AS label, 'service_nodes' AS table_name, count(*) AS rows FROM service_nodes
UNION ALL SELECT '2026-07-24_11' AS label, 'account_options' AS table_name, count(*) AS rows FROM account_options
UNION ALL SELECT '2026-07-24_11' AS label, 'invoices' AS table_name, count(*) AS rows FROM invoices
UNION ALL SELECT '2026-07-24_11' AS label, 'payments' AS table_name, count(*) AS rows FROM payments
UNION ALL SELECT '2026-07-24_11' AS label, 'payment_transactions' AS table_name, count(*) AS rows FROM payment_transactions
UNION ALL SELECT '2026-07-24_11' AS label, 'catalog_items' AS table_name, count(*) AS rows FROM catalog_items
UNION ALL SELECT '2026-07-24_11' AS label, 'shops' AS table_name, count(*) AS rows FROM shops
UNION ALL SELECT '2026-07-24_11' AS label, 'shop_items' AS table_name, count(*) AS rows FROM shop_items
UNION ALL SELECT '2026-07-24_11' AS label, 'account_changes' AS table_name, count(*) AS rows FROM account_changes
