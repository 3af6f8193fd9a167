-- Each account's top ancestor, depth and how its parent chain ends.
WITH RECURSIVE up(id, cur, depth, path) AS (
    SELECT id, id, 0, [id] FROM accounts
    UNION ALL
    SELECT u.id, p.id, u.depth + 1, list_append(u.path, p.id) FROM up u
    JOIN accounts c ON c.id = u.cur
    JOIN accounts p ON p.id = c.fk_parent_account_id
    WHERE NOT list_contains(u.path, p.id)
),
top AS (SELECT id, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM up GROUP BY id)
SELECT t.id, t.root_id, t.depth,
    CASE WHEN r.fk_parent_account_id IS NULL THEN 'ok'
         WHEN r.fk_parent_account_id NOT IN (SELECT id FROM accounts) THEN 'broken'
         ELSE 'cycle' END AS status
FROM top t JOIN accounts r ON r.id = t.root_id
