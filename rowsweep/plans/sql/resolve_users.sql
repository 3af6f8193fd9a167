-- Login records matching the sample accounts' login names ignoring case and trailing spaces.
WITH names AS (SELECT DISTINCT l.username FROM accounts a JOIN logins l ON lower(l.fk_account_id) = lower(a.id) WHERE a.name LIKE '%3')
SELECT DISTINCT n.username, l.username AS matched_username, lower(l.fk_account_id) AS matched_account_id, n.username = l.username AS exact
FROM names n JOIN logins l ON lower(rtrim(n.username, ' ')) = lower(rtrim(l.username, ' '))
