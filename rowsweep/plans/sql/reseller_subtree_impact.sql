-- Rows a purge of each reseller with all its descendants would delete.
WITH RECURSIVE d(ancestor_id, descendant_id, path) AS (
    SELECT p.id, c.id, [p.id, c.id] FROM accounts c JOIN accounts p ON c.fk_parent_account_id = p.id WHERE c.id <> p.id
    UNION ALL
    SELECT d.ancestor_id, c.id, list_append(d.path, c.id) FROM d
    JOIN accounts c ON c.fk_parent_account_id = d.descendant_id
    WHERE NOT list_contains(d.path, c.id)
),
tree(lid, owner) AS (
    SELECT lid, fk_account_id FROM service_nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT c.lid, c.fk_account_id FROM service_nodes c JOIN tree t ON c.parent_id = t.lid AND c.fk_account_id = t.owner
),
resellers AS (SELECT DISTINCT ancestor_id AS reseller_id FROM d WHERE ancestor_id NOT IN (SELECT id FROM accounts WHERE name = '100000')),
members AS (
    SELECT reseller_id, reseller_id AS member FROM resellers
    UNION SELECT ancestor_id, descendant_id FROM d WHERE ancestor_id IN (SELECT reseller_id FROM resellers)
),
inv AS (SELECT m.reseller_id, v.id FROM members m JOIN invoices v ON v.customer_id = m.member)
SELECT r.reseller_id,
    (SELECT count(*) FROM members m WHERE m.reseller_id = r.reseller_id) AS accounts,
    (SELECT count(*) FROM logins l JOIN members m ON lower(l.fk_account_id) = lower(m.member) WHERE m.reseller_id = r.reseller_id) AS logins,
    (SELECT count(*) FROM inv WHERE inv.reseller_id = r.reseller_id) AS invoices,
    (SELECT count(*) FROM payments p JOIN inv ON p.fk_invoice_id = inv.id WHERE inv.reseller_id = r.reseller_id) AS payments,
    (SELECT count(*) FROM tree t WHERE t.owner IN (
        SELECT a.name FROM members m JOIN accounts a ON a.id = m.member WHERE m.reseller_id = r.reseller_id)) AS service_nodes
FROM resellers r
