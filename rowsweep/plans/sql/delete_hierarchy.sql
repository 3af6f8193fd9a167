-- Physical services of the deleted service nodes of the sample owners.
WITH RECURSIVE
owners AS (SELECT DISTINCT fk_account_id AS key FROM service_nodes WHERE fk_account_id LIKE '%3' UNION SELECT '100001'),
tree(lid, fk_sid, owner, level) AS (
    SELECT n.lid, n.fk_sid, n.fk_account_id, 0 FROM service_nodes n
    WHERE n.parent_id IS NULL AND n.fk_account_id IN (SELECT key FROM owners)
    UNION ALL
    SELECT c.lid, c.fk_sid, c.fk_account_id, t.level + 1 FROM service_nodes c
    JOIN tree t ON c.parent_id = t.lid AND c.fk_account_id = t.owner
),
bad AS (SELECT DISTINCT owner FROM tree WHERE fk_sid IS NULL)
SELECT fk_sid, count(*) AS nodes FROM tree WHERE owner NOT IN (SELECT owner FROM bad) AND fk_sid IS NOT NULL GROUP BY fk_sid
