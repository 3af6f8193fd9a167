-- The change log with redelivered copies removed.
SELECT DISTINCT * FROM account_changes
