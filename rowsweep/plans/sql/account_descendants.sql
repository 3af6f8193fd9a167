-- Every account below each parent account, with its depth.
WITH RECURSIVE d(ancestor_id, descendant_id, depth, path) AS (
    SELECT p.id, c.id, 1, [p.id, c.id] FROM accounts c JOIN accounts p ON c.fk_parent_account_id = p.id WHERE c.id <> p.id
    UNION ALL
    SELECT d.ancestor_id, c.id, d.depth + 1, list_append(d.path, c.id) FROM d
    JOIN accounts c ON c.fk_parent_account_id = d.descendant_id
    WHERE NOT list_contains(d.path, c.id)
)
SELECT ancestor_id, descendant_id, min(depth) AS depth FROM d GROUP BY 1, 2
