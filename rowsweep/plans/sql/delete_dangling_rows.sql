-- Child rows pointing at nothing: rows deleted and kept per table.
SELECT 'logins' AS table_name,
    count(*) FILTER (WHERE lower(fk_account_id) NOT IN (SELECT lower(id) FROM accounts)) AS rows_deleted,
    count(*) FILTER (WHERE NOT (lower(fk_account_id) NOT IN (SELECT lower(id) FROM accounts))) AS rows_kept FROM logins
UNION ALL
SELECT 'shop_items',
    count(*) FILTER (WHERE fk_item_id NOT IN (SELECT id FROM catalog_items) OR fk_shop_id NOT IN (SELECT id FROM shops)),
    count(*) FILTER (WHERE NOT (fk_item_id NOT IN (SELECT id FROM catalog_items) OR fk_shop_id NOT IN (SELECT id FROM shops))) FROM shop_items
UNION ALL
SELECT 'payments',
    count(*) FILTER (WHERE fk_invoice_id IS NOT NULL AND fk_invoice_id NOT IN (SELECT id FROM invoices)),
    count(*) FILTER (WHERE NOT (fk_invoice_id IS NOT NULL AND fk_invoice_id NOT IN (SELECT id FROM invoices))) FROM payments
