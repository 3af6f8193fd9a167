-- Deepest level and node count per requested owner.
WITH RECURSIVE
owners AS (SELECT DISTINCT fk_account_id AS key FROM service_nodes WHERE fk_account_id LIKE '%3' UNION SELECT '100001' UNION SELECT '0000000'),
tree(lid, fk_sid, owner, level) AS (
    SELECT n.lid, n.fk_sid, n.fk_account_id, 0 FROM service_nodes n
    WHERE n.parent_id IS NULL AND n.fk_account_id IN (SELECT key FROM owners)
    UNION ALL
    SELECT c.lid, c.fk_sid, c.fk_account_id, t.level + 1 FROM service_nodes c
    JOIN tree t ON c.parent_id = t.lid AND c.fk_account_id = t.owner
)
SELECT o.key AS owner, max(t.level) AS max_level, count(t.lid) AS nodes FROM owners o LEFT JOIN tree t ON t.owner = o.key GROUP BY o.key
