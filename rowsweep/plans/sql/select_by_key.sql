-- Account numbers resolved to ids, with unknown and ambiguous numbers flagged.
SELECT n.key, CASE WHEN count(a.id) = 1 THEN min(a.id) END AS id, count(a.id) >= 2 AS ambiguous
FROM (SELECT DISTINCT name AS key FROM accounts WHERE name LIKE '%3' UNION SELECT '100001' UNION SELECT '0000000') n
LEFT JOIN accounts a ON a.name = n.key GROUP BY n.key
