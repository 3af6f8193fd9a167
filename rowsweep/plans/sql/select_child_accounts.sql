-- Every account with a parent pointer.
SELECT name AS key, id FROM accounts WHERE fk_parent_account_id IS NOT NULL
