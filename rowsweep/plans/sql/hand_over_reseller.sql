-- Rows that only the large reseller's accounts have, that others have too, and all others.
WITH RECURSIVE
grp(id) AS (
    SELECT id FROM accounts WHERE name = '100001'
    UNION SELECT c.id FROM accounts c JOIN grp g ON c.fk_parent_account_id = g.id
),
tree(lid, owner) AS (
    SELECT lid, fk_account_id FROM service_nodes WHERE parent_id IS NULL
    UNION ALL SELECT c.lid, c.fk_account_id FROM service_nodes c JOIN tree t ON c.parent_id = t.lid AND c.fk_account_id = t.owner
),
chain(account, id) AS (
    SELECT a.id, o.id FROM accounts a JOIN account_options o ON o.id = a.fk_account_options_id
    UNION SELECT c.account, n.id FROM chain c JOIN account_options o ON o.id = c.id JOIN account_options n ON n.id = o.fk_subaccount_options_id
),
inv AS (SELECT i.id, i.reference_number, a.id AS account FROM invoices i JOIN accounts a ON a.id = i.customer_id),
paid AS (SELECT p.id, i.account FROM payments p JOIN inv i ON i.id = p.fk_invoice_id),
shop AS (SELECT s.id, a.id AS account FROM shops s JOIN accounts a ON a.id = s.fk_reseller_id),
login_rows AS (SELECT row_number() OVER () AS rowid, fk_account_id FROM logins),
owned AS (
    SELECT 'accounts' AS t, id AS k, id AS account FROM accounts
    UNION SELECT 'logins', l.rowid::VARCHAR, a.id FROM login_rows l JOIN accounts a ON lower(l.fk_account_id) = lower(a.id)
    UNION SELECT 'account_addresses', d.id, a.id FROM account_addresses d
        JOIN (SELECT id, unnest([fk_main_address_id, fk_billing_address_id, fk_shipping_address_id]) AS f FROM accounts) a ON a.f = d.id
    UNION SELECT 'service_nodes', t.lid, a.id FROM tree t JOIN accounts a ON a.name = t.owner
    UNION SELECT 'account_options', id, account FROM chain
    UNION SELECT 'invoices', id, account FROM inv
    UNION SELECT 'payments', id::VARCHAR, account FROM paid
    UNION SELECT 'payments', p.id::VARCHAR, i.account FROM payments p JOIN inv i ON i.id = p.new_invoice_id
    UNION SELECT 'payments', p.id::VARCHAR, o.account FROM payments p JOIN paid o ON o.id = p.fk_original_payment_id WHERE p.fk_invoice_id IS NULL
    UNION SELECT 'payment_transactions', p.id::VARCHAR, i.account FROM payment_transactions p
        JOIN inv i ON i.reference_number = p.transaction_reference WHERE p.transaction_reference_type = '1'
    UNION SELECT 'shops', id, account FROM shop
    UNION SELECT 'shop_items', l.id, s.account FROM shop_items l JOIN shop s ON s.id = l.fk_shop_id
),
kept AS (SELECT t, k, bool_or(account NOT IN (FROM grp)) AS needed FROM owned GROUP BY 1, 2 HAVING bool_or(account IN (FROM grp))),
sizes AS (
    SELECT 'accounts' AS t, count(*) AS n FROM accounts UNION ALL SELECT 'logins', count(*) FROM logins
    UNION ALL SELECT 'account_addresses', count(*) FROM account_addresses UNION ALL SELECT 'service_nodes', count(*) FROM service_nodes
    UNION ALL SELECT 'account_options', count(*) FROM account_options UNION ALL SELECT 'invoices', count(*) FROM invoices
    UNION ALL SELECT 'payments', count(*) FROM payments UNION ALL SELECT 'payment_transactions', count(*) FROM payment_transactions
    UNION ALL SELECT 'shops', count(*) FROM shops UNION ALL SELECT 'shop_items', count(*) FROM shop_items
)
SELECT s.t AS table_name, count(k.k) FILTER (NOT needed) AS rows_moved, count(k.k) FILTER (needed) AS rows_shared, any_value(n) - count(k.k) AS rows_left
FROM sizes s LEFT JOIN kept k ON k.t = s.t GROUP BY 1
UNION ALL SELECT 'catalog_items', 0, count(*), 0 FROM catalog_items
