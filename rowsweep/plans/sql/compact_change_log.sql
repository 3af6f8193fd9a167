-- Changes from 2026 on, and the last earlier change of each account.
WITH log AS (SELECT DISTINCT * FROM account_changes)
SELECT * FROM log WHERE ts >= TIMESTAMP '2026-01-01'
UNION ALL
(SELECT * FROM log WHERE ts < TIMESTAMP '2026-01-01'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts DESC, seq DESC) = 1)
