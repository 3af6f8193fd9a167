-- How each account's options chain ends, and whether it shares rows with another account's chain.
WITH RECURSIVE walk(account_id, id, hop, path) AS (
    SELECT a.id, o.id, 0, [o.id] FROM accounts a JOIN account_options o ON o.id = a.fk_account_options_id
    UNION ALL
    SELECT w.account_id, o.id, w.hop + 1, list_append(w.path, o.id) FROM walk w
    JOIN account_options cur ON cur.id = w.id
    JOIN account_options o ON o.id = cur.fk_subaccount_options_id
    WHERE NOT list_contains(w.path, o.id)
),
last AS (SELECT account_id, count(*) AS length, arg_max(id, hop) AS last_id FROM walk GROUP BY account_id),
shared AS (SELECT DISTINCT w.account_id FROM walk w JOIN walk v ON v.id = w.id AND v.account_id <> w.account_id)
SELECT a.id AS account_id, coalesce(l.length, 0) AS length,
    CASE WHEN l.last_id IS NULL THEN 'missing'
         WHEN o.fk_subaccount_options_id IS NULL THEN 'null'
         WHEN o.fk_subaccount_options_id NOT IN (SELECT id FROM account_options) THEN 'missing'
         ELSE 'cycle' END AS "end",
    a.id IN (SELECT account_id FROM shared) AS shared
FROM accounts a LEFT JOIN last l ON l.account_id = a.id LEFT JOIN account_options o ON o.id = l.last_id
WHERE a.fk_account_options_id IS NOT NULL
