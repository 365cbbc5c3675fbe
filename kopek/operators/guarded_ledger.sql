-- Ledger calls replayed per (client_id, account_number) in seq order by a recursive walk.
WITH RECURSIVE ops AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id, account_number ORDER BY seq) AS rn
  FROM ledger_ops WHERE client_id IS NOT NULL AND account_number IS NOT NULL),
walk AS (
  SELECT o.client_id, o.account_number, o.rn, o.seq, o.op, o.amount,
         CASE WHEN o.op = 'open' THEN 'ok'
              WHEN o.op IN ('deposit', 'withdraw') THEN 'no_account'
              ELSE 'unknown_op' END AS status,
         CASE WHEN o.op = 'open' THEN CAST(0 AS DECIMAL(25,2)) END AS bal
  FROM ops o WHERE o.rn = 1
  UNION ALL
  SELECT o.client_id, o.account_number, o.rn, o.seq, o.op, o.amount,
         CASE WHEN o.op = 'open' THEN 'ok'
              WHEN o.op IN ('deposit', 'withdraw') AND w.bal IS NULL THEN 'no_account'
              WHEN o.op IN ('deposit', 'withdraw') AND o.amount IS NULL THEN 'invalid_amount'
              WHEN o.op = 'deposit' THEN 'ok'
              WHEN o.op = 'withdraw' AND w.bal >= o.amount THEN 'ok'
              WHEN o.op = 'withdraw' THEN 'insufficient_funds'
              ELSE 'unknown_op' END,
         CASE WHEN o.op = 'open' THEN CAST(0 AS DECIMAL(25,2))
              WHEN w.bal IS NULL OR o.amount IS NULL THEN w.bal
              WHEN o.op = 'deposit' THEN CAST(w.bal + o.amount AS DECIMAL(25,2))
              WHEN o.op = 'withdraw' AND w.bal >= o.amount THEN CAST(w.bal - o.amount AS DECIMAL(25,2))
              ELSE w.bal END
  FROM walk w JOIN ops o
    ON o.client_id = w.client_id AND o.account_number = w.account_number AND o.rn = w.rn + 1)
SELECT seq, client_id, account_number, op, amount, status, bal AS balance_after FROM walk
UNION ALL
SELECT seq, client_id, account_number, op, amount, 'no_account', NULL
FROM ledger_ops WHERE client_id IS NULL OR account_number IS NULL
