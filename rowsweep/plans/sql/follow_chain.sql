-- Options rows reached from each account's chain head, with hop numbers.
WITH RECURSIVE walk(account_id, id, hop, path) AS (
    SELECT a.id, o.id, 0, [o.id] FROM accounts a JOIN account_options o ON o.id = a.fk_account_options_id
    UNION ALL
    SELECT w.account_id, o.id, w.hop + 1, list_append(w.path, o.id) FROM walk w
    JOIN account_options cur ON cur.id = w.id
    JOIN account_options o ON o.id = cur.fk_subaccount_options_id
    WHERE NOT list_contains(w.path, o.id)
)
SELECT account_id, id, hop FROM walk
