-- Service nodes no same-owner walk from a root reaches, with the first broken link.
WITH RECURSIVE up(lid, cur, depth, path) AS (
    SELECT lid, lid, 0, [lid] FROM service_nodes
    UNION ALL
    SELECT u.lid, p.lid, u.depth + 1, list_append(u.path, p.lid) FROM up u
    JOIN service_nodes c ON c.lid = u.cur
    JOIN service_nodes p ON p.lid = c.parent_id AND p.fk_account_id = c.fk_account_id
    WHERE NOT list_contains(u.path, p.lid)
),
top AS (SELECT lid, arg_max(cur, depth) AS top FROM up GROUP BY lid)
SELECT n.lid, n.fk_account_id,
    CASE WHEN t.parent_id NOT IN (SELECT lid FROM service_nodes) THEN 'dangling'
         WHEN (SELECT fk_account_id FROM service_nodes p WHERE p.lid = t.parent_id) <> t.fk_account_id THEN 'other_owner'
         ELSE 'cycle' END AS reason
FROM top x JOIN service_nodes n ON n.lid = x.lid JOIN service_nodes t ON t.lid = x.top
WHERE t.parent_id IS NOT NULL
