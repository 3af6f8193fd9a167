-- Per reference column: rows naming no target row, and null rows.
SELECT 'accounts' AS table_name, 'fk_parent_account_id' AS column_name, count(*) FILTER (WHERE fk_parent_account_id IS NOT NULL AND fk_parent_account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_parent_account_id IS NULL) AS null_rows FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'fk_main_address_id' AS column_name, count(*) FILTER (WHERE fk_main_address_id IS NOT NULL AND fk_main_address_id NOT IN (SELECT id FROM account_addresses WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_main_address_id IS NULL) AS null_rows FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'fk_billing_address_id' AS column_name, count(*) FILTER (WHERE fk_billing_address_id IS NOT NULL AND fk_billing_address_id NOT IN (SELECT id FROM account_addresses WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_billing_address_id IS NULL) AS null_rows FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'fk_shipping_address_id' AS column_name, count(*) FILTER (WHERE fk_shipping_address_id IS NOT NULL AND fk_shipping_address_id NOT IN (SELECT id FROM account_addresses WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_shipping_address_id IS NULL) AS null_rows FROM accounts
UNION ALL SELECT 'accounts' AS table_name, 'fk_account_options_id' AS column_name, count(*) FILTER (WHERE fk_account_options_id IS NOT NULL AND fk_account_options_id NOT IN (SELECT id FROM account_options WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_account_options_id IS NULL) AS null_rows FROM accounts
UNION ALL SELECT 'logins' AS table_name, 'fk_account_id' AS column_name, count(*) FILTER (WHERE fk_account_id IS NOT NULL AND lower(fk_account_id) NOT IN (SELECT lower(id) FROM accounts)) AS dangling_rows, count(*) FILTER (WHERE fk_account_id IS NULL) AS null_rows FROM logins
UNION ALL SELECT 'service_nodes' AS table_name, 'parent_id' AS column_name, count(*) FILTER (WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT lid FROM service_nodes WHERE lid IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE parent_id IS NULL) AS null_rows FROM service_nodes
UNION ALL SELECT 'account_options' AS table_name, 'fk_subaccount_options_id' AS column_name, count(*) FILTER (WHERE fk_subaccount_options_id IS NOT NULL AND fk_subaccount_options_id NOT IN (SELECT id FROM account_options WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_subaccount_options_id IS NULL) AS null_rows FROM account_options
UNION ALL SELECT 'invoices' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM invoices
UNION ALL SELECT 'payments' AS table_name, 'fk_invoice_id' AS column_name, count(*) FILTER (WHERE fk_invoice_id IS NOT NULL AND fk_invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_invoice_id IS NULL) AS null_rows FROM payments
UNION ALL SELECT 'payments' AS table_name, 'new_invoice_id' AS column_name, count(*) FILTER (WHERE new_invoice_id IS NOT NULL AND new_invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE new_invoice_id IS NULL) AS null_rows FROM payments
UNION ALL SELECT 'payments' AS table_name, 'fk_original_payment_id' AS column_name, count(*) FILTER (WHERE fk_original_payment_id IS NOT NULL AND fk_original_payment_id NOT IN (SELECT id FROM payments WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_original_payment_id IS NULL) AS null_rows FROM payments
UNION ALL SELECT 'shops' AS table_name, 'fk_reseller_id' AS column_name, count(*) FILTER (WHERE fk_reseller_id IS NOT NULL AND fk_reseller_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_reseller_id IS NULL) AS null_rows FROM shops
UNION ALL SELECT 'shop_items' AS table_name, 'fk_item_id' AS column_name, count(*) FILTER (WHERE fk_item_id IS NOT NULL AND fk_item_id NOT IN (SELECT id FROM catalog_items WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_item_id IS NULL) AS null_rows FROM shop_items
UNION ALL SELECT 'shop_items' AS table_name, 'fk_shop_id' AS column_name, count(*) FILTER (WHERE fk_shop_id IS NOT NULL AND fk_shop_id NOT IN (SELECT id FROM shops WHERE id IS NOT NULL)) AS dangling_rows, count(*) FILTER (WHERE fk_shop_id IS NULL) AS null_rows FROM shop_items
