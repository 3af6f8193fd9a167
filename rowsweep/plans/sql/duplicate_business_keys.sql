-- Account numbers and article numbers held by several rows.
SELECT 'account' AS kind, name AS key, count(*) AS rows, list_sort(list(id)) AS ids FROM accounts WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'article', article_number, count(*), list_sort(list(id)) FROM catalog_items WHERE article_number IS NOT NULL GROUP BY article_number HAVING count(*) >= 2
