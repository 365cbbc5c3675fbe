-- Running balance after each leg: time (NULL last), tx_id, debit before credit.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
legs AS (
  SELECT tx_id, 'credit' AS leg, to_account_id AS account_id, created_at,
         CAST(amount AS DECIMAL(15,2)) AS delta FROM tx
  WHERE tx_type IN ('cash_deposit', 'transfer') AND to_account_id IS NOT NULL
  UNION ALL
  SELECT tx_id, 'debit', from_account_id, created_at, CAST(-amount AS DECIMAL(15,2)) FROM tx
  WHERE tx_type IN ('cash_withdrawal', 'transfer', 'payment') AND from_account_id IS NOT NULL)
SELECT l.account_id, l.tx_id, l.leg, l.created_at, l.delta,
       CAST(a.balance + SUM(l.delta) OVER (
         PARTITION BY l.account_id
         ORDER BY l.created_at ASC NULLS LAST, l.tx_id, CASE WHEN l.leg = 'debit' THEN 0 ELSE 1 END
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS balance_after
FROM legs l JOIN accounts a ON a.account_id = l.account_id
