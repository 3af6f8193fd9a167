-- Login names of the sample accounts.
SELECT DISTINCT a.name AS key, l.username FROM accounts a JOIN logins l ON lower(l.fk_account_id) = lower(a.id) WHERE a.name LIKE '%3'
