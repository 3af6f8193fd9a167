-- The account table after applying the change log.
WITH winners AS (
    SELECT account_id, lower(trim(op)) AS op, name, status, ts AS changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts DESC, seq DESC) AS rn
        FROM (SELECT DISTINCT * FROM account_changes )
    ) WHERE rn = 1
)
SELECT id, name, status FROM accounts WHERE id NOT IN (SELECT account_id FROM winners)
UNION ALL SELECT account_id, name, status FROM winners WHERE op <> 'delete'
