-- Each account's state at 2025-06-30 23:59:59 from the change log.
WITH winners AS (
    SELECT account_id, lower(trim(op)) AS op, name, status, ts AS changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts DESC, seq DESC) AS rn
        FROM (SELECT DISTINCT * FROM account_changes WHERE ts <= TIMESTAMP '2025-06-30 23:59:59')
    ) WHERE rn = 1
)
SELECT account_id, name, status, changed_at FROM winners WHERE op <> 'delete'
