-- Outcome per owner number of a provisioning purge.
WITH RECURSIVE
owners AS (SELECT DISTINCT fk_account_id AS key FROM service_nodes WHERE fk_account_id LIKE '%3' OR fk_account_id LIKE '9%' UNION SELECT '100001'),
tree(lid, fk_sid, owner, level) AS (
    SELECT n.lid, n.fk_sid, n.fk_account_id, 0 FROM service_nodes n
    WHERE n.parent_id IS NULL AND n.fk_account_id IN (SELECT key FROM owners)
    UNION ALL
    SELECT c.lid, c.fk_sid, c.fk_account_id, t.level + 1 FROM service_nodes c
    JOIN tree t ON c.parent_id = t.lid AND c.fk_account_id = t.owner
),
per AS (SELECT owner, count(*) AS n, count(*) FILTER (WHERE fk_sid IS NULL) AS no_sid FROM tree GROUP BY owner)
SELECT o.key AS owner,
    CASE WHEN p.no_sid > 0 THEN 'error' WHEN p.n > 0 THEN 'purged' ELSE 'not_found' END AS status,
    CASE WHEN p.no_sid > 0 THEN 0 ELSE coalesce(p.n, 0) END AS nodes_deleted
FROM owners o LEFT JOIN per p ON p.owner = o.key
