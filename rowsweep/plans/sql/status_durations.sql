-- Seconds and intervals per account and status from consecutive changes.
WITH c AS (SELECT DISTINCT account_id, ts, seq, lower(trim(op)) AS op, status FROM account_changes),
n AS (SELECT *, lead(ts) OVER (PARTITION BY account_id ORDER BY ts, seq) AS next_ts FROM c)
SELECT account_id, status,
    CAST(sum(floor((epoch_us(coalesce(next_ts, TIMESTAMP '2027-01-01 00:00:00')) - epoch_us(ts)) / 1000000)) AS BIGINT) AS seconds,
    count(*) AS intervals
FROM n WHERE op <> 'delete' AND status IS NOT NULL GROUP BY 1, 2
