-- Changes that arrived more than an hour after they happened.
SELECT DISTINCT seq, account_id, ts, CAST(floor((epoch_us(ingested_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM account_changes WHERE epoch_us(ingested_at) - epoch_us(ts) > 3600000000
