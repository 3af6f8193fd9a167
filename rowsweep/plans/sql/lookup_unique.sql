-- Product id per article number, with missing and ambiguous numbers.
SELECT n.key, CASE WHEN count(c.id) = 1 THEN min(c.id) END AS id,
    CASE WHEN count(c.id) >= 2 THEN 'ambiguous' WHEN count(c.id) = 0 THEN 'missing' ELSE 'found' END AS status
FROM (SELECT DISTINCT article_number AS key FROM catalog_items WHERE article_number IS NOT NULL UNION SELECT 'NOPE-000') n
LEFT JOIN catalog_items c ON c.article_number = n.key GROUP BY n.key
