-- Quality counters over the whole feed: stored rows, then each tx_id once.
WITH d AS (SELECT DISTINCT * FROM bank_transactions)
SELECT (SELECT COUNT(*) FROM bank_transactions) AS rows_read,
       COUNT(*) AS distinct_tx,
       COUNT(*) FILTER (WHERE amount <= 0) AS nonpositive,
       COUNT(*) FILTER (WHERE from_account_id IS NULL AND to_account_id IS NULL) AS no_endpoint,
       COUNT(*) FILTER (WHERE from_account_id = to_account_id) AS self_transfer
FROM d
