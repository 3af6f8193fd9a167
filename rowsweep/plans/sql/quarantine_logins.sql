-- Distinct logins with lower-cased account ids, flagged when no account has the id.
SELECT DISTINCT lower(fk_account_id) AS fk_account_id, username, created_time,
    lower(fk_account_id) NOT IN (SELECT lower(id) FROM accounts) AS quarantined FROM logins
