-- Opening balance plus the account's legs; NULL stays NULL.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
legs AS (
  SELECT to_account_id AS account_id, amount AS delta FROM tx
  WHERE tx_type IN ('cash_deposit', 'transfer') AND to_account_id IS NOT NULL
  UNION ALL
  SELECT from_account_id, -amount FROM tx
  WHERE tx_type IN ('cash_withdrawal', 'transfer', 'payment') AND from_account_id IS NOT NULL),
d AS (SELECT account_id, SUM(delta) AS delta FROM legs GROUP BY account_id)
SELECT a.account_id, CAST(a.balance + COALESCE(d.delta, 0) AS DECIMAL(25,2)) AS balance
FROM accounts a LEFT JOIN d ON d.account_id = a.account_id
