-- Shortest transfer-path length (1 to 3 hops) from account 2 to every other account.
WITH RECURSIVE e AS (
  SELECT DISTINCT from_account_id AS src, to_account_id AS dst FROM bank_transactions
  WHERE tx_type = 'transfer' AND from_account_id IS NOT NULL AND to_account_id IS NOT NULL),
bfs(account_id, hops) AS (
  SELECT CAST(2 AS BIGINT), 0
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN e ON e.src = b.account_id WHERE b.hops < 3)
SELECT account_id, CAST(MIN(hops) AS INTEGER) AS hops FROM bfs
WHERE account_id <> 2 GROUP BY account_id
