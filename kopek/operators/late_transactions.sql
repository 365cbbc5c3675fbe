-- Transactions whose time is more than an hour behind the latest earlier-arrived one.
WITH tx AS (SELECT DISTINCT tx_id, created_at FROM bank_transactions),
p AS (SELECT tx_id, created_at,
             MAX(created_at) OVER (ORDER BY tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM tx)
SELECT tx_id, created_at, prior_max,
       CAST(floor(epoch_us(prior_max - created_at) / 1000000) AS BIGINT) AS lag_seconds
FROM p
WHERE created_at IS NOT NULL AND prior_max - created_at > INTERVAL 1 HOUR
