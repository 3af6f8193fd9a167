-- Rows held about the exported accounts, per table and account.
WITH acc AS (SELECT * FROM accounts WHERE name IN ('100233', '100001')),
inv AS (SELECT v.*, a.id AS account_id FROM invoices v JOIN acc a ON v.customer_id = a.id),
addr AS (
    SELECT DISTINCT id AS account_id, unnest([fk_main_address_id, fk_billing_address_id, fk_shipping_address_id]) AS addr FROM acc
)
SELECT 'accounts' AS table_name, id AS account_id, count(*) AS rows FROM acc GROUP BY 2
UNION ALL SELECT 'account_addresses', x.account_id, count(*) FROM addr x JOIN account_addresses d ON d.id = x.addr GROUP BY 2
UNION ALL SELECT 'logins', a.id, count(*) FROM logins l JOIN acc a ON lower(l.fk_account_id) = lower(a.id) GROUP BY 2
UNION ALL SELECT 'invoices', account_id, count(*) FROM inv GROUP BY 2
UNION ALL SELECT 'payments', i.account_id, count(*) FROM payments p JOIN inv i ON p.fk_invoice_id = i.id GROUP BY 2
UNION ALL SELECT 'account_changes', a.id, count(*) FROM account_changes c JOIN acc a ON c.account_id = a.id GROUP BY 2
