-- Identity rows of the sample accounts' login names, by name and account.
WITH RECURSIVE
acc AS (
    SELECT min(a.id) AS id FROM accounts a WHERE a.name LIKE '%3' GROUP BY a.name HAVING count(*) = 1
),
names AS (SELECT DISTINCT username FROM logins WHERE lower(fk_account_id) IN (SELECT lower(id) FROM acc))
SELECT username, lower(fk_account_id) AS fk_account_id, count(*) AS rows
FROM logins WHERE username IN (SELECT username FROM names) GROUP BY 1, 2
