-- Every quality rule over all tables in one report.
WITH r AS (
SELECT 'nonpositive_amount' AS rule, 'bank_transactions' AS table_name, 'amount' AS column_name,
       COUNT(*) FILTER (WHERE amount <= 0) AS violations
FROM bank_transactions
UNION ALL
SELECT 'missing_email' AS rule, 'account_holders' AS table_name, 'email' AS column_name,
       COUNT(*) FILTER (WHERE email IS NULL OR email = '') AS violations
FROM account_holders
UNION ALL
SELECT 'null_balance' AS rule, 'accounts' AS table_name, 'balance' AS column_name,
       COUNT(*) FILTER (WHERE balance IS NULL) AS violations
FROM accounts
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT 'orphan_key' AS rule, 'accounts' AS table_name, 'client_id' AS column_name,
       COUNT(*) AS violations FROM accounts
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM account_holders WHERE client_id IS NOT NULL)
UNION ALL
SELECT 'orphan_key', 'accounts', 'product_id', COUNT(*) FROM accounts
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'orphan_key', 'accounts', 'branch_id', COUNT(*) FROM accounts
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
UNION ALL
SELECT 'orphan_key', 'bank_transactions', 'from_account_id', COUNT(*) FROM bank_transactions
WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'orphan_key', 'bank_transactions', 'to_account_id', COUNT(*) FROM bank_transactions
WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'required_column' AS rule, 'branches' AS table_name, 'branch_id' AS column_name, COUNT(*) FILTER (WHERE branch_id IS NULL) AS violations FROM branches
UNION ALL SELECT 'required_column', 'branches', 'city', COUNT(*) FILTER (WHERE city IS NULL) FROM branches
UNION ALL SELECT 'required_column', 'products', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'required_column', 'products', 'product_name', COUNT(*) FILTER (WHERE product_name IS NULL) FROM products
UNION ALL SELECT 'required_column', 'account_holders', 'client_id', COUNT(*) FILTER (WHERE client_id IS NULL) FROM account_holders
UNION ALL SELECT 'required_column', 'account_holders', 'full_name', COUNT(*) FILTER (WHERE full_name IS NULL) FROM account_holders
UNION ALL SELECT 'required_column', 'accounts', 'account_id', COUNT(*) FILTER (WHERE account_id IS NULL) FROM accounts
UNION ALL SELECT 'required_column', 'accounts', 'account_number', COUNT(*) FILTER (WHERE account_number IS NULL) FROM accounts
UNION ALL SELECT 'required_column', 'bank_transactions', 'tx_id', COUNT(*) FILTER (WHERE tx_id IS NULL) FROM bank_transactions
UNION ALL SELECT 'required_column', 'bank_transactions', 'amount', COUNT(*) FILTER (WHERE amount IS NULL) FROM bank_transactions
UNION ALL SELECT 'required_column', 'currency_rates', 'rate_id', COUNT(*) FILTER (WHERE rate_id IS NULL) FROM currency_rates
UNION ALL
SELECT 'too_long' AS rule, 'account_holders' AS table_name, 'gender' AS column_name,
       COUNT(*) FILTER (WHERE length(gender) > 1) AS violations FROM account_holders
UNION ALL SELECT 'too_long', 'accounts', 'account_number', COUNT(*) FILTER (WHERE length(account_number) > 20) FROM accounts
UNION ALL SELECT 'too_long', 'accounts', 'currency', COUNT(*) FILTER (WHERE length(currency) > 3) FROM accounts
UNION ALL SELECT 'too_long', 'currency_rates', 'currency_code', COUNT(*) FILTER (WHERE length(currency_code) > 3) FROM currency_rates
) SELECT * FROM r
