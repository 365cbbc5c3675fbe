-- Distinct non-NULL key values stored in more than one row, per declared key.
WITH v AS (
  SELECT 'branches' AS t, 'branch_id' AS c, CAST(branch_id AS VARCHAR) AS v FROM branches
  UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR) FROM products
  UNION ALL SELECT 'account_holders', 'client_id', CAST(client_id AS VARCHAR) FROM account_holders
  UNION ALL SELECT 'account_holders', 'email', email FROM account_holders
  UNION ALL SELECT 'accounts', 'account_id', CAST(account_id AS VARCHAR) FROM accounts
  UNION ALL SELECT 'accounts', 'account_number', account_number FROM accounts
  UNION ALL SELECT 'bank_transactions', 'tx_id', CAST(tx_id AS VARCHAR) FROM bank_transactions
  UNION ALL SELECT 'currency_rates', 'rate_id', CAST(rate_id AS VARCHAR) FROM currency_rates),
keys AS (SELECT DISTINCT t, c FROM v),
dup AS (SELECT t, c, COUNT(*) AS n FROM (
          SELECT t, c, v FROM v WHERE v IS NOT NULL GROUP BY t, c, v HAVING COUNT(*) > 1)
        GROUP BY t, c)
SELECT 'duplicate_key' AS rule, keys.t AS table_name, keys.c AS column_name,
       COALESCE(dup.n, 0) AS violations
FROM keys LEFT JOIN dup ON dup.t = keys.t AND dup.c = keys.c
