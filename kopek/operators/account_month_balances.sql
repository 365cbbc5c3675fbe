-- Each account's balance at the end of every month with legs (NULL month last).
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
legs AS (
  SELECT to_account_id AS account_id, created_at, amount AS delta FROM tx
  WHERE tx_type IN ('cash_deposit', 'transfer') AND to_account_id IS NOT NULL
  UNION ALL
  SELECT from_account_id, created_at, -amount FROM tx
  WHERE tx_type IN ('cash_withdrawal', 'transfer', 'payment') AND from_account_id IS NOT NULL),
m AS (SELECT account_id, strftime(created_at, '%Y-%m') AS month, SUM(delta) AS month_delta,
             COUNT(*) AS legs
      FROM legs GROUP BY 1, 2)
SELECT m.account_id, m.month, m.legs, CAST(m.month_delta AS DECIMAL(25,2)) AS month_delta,
       CAST(a.balance + SUM(m.month_delta) OVER (PARTITION BY m.account_id
            ORDER BY m.month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(25,2)) AS balance_end
FROM m JOIN accounts a ON a.account_id = m.account_id
