-- The three gate rules in order, each counted, with failed = violations > 0.
WITH c AS (
  SELECT 1 AS rule_no, 'nonpositive_amount' AS rule, 'bank_transactions' AS table_name,
         COUNT(*) FILTER (WHERE amount <= 0) AS violations FROM bank_transactions
  UNION ALL
  SELECT 2, 'missing_email', 'account_holders',
         COUNT(*) FILTER (WHERE email IS NULL OR email = '') FROM account_holders
  UNION ALL
  SELECT 3, 'null_balance', 'accounts', COUNT(*) FILTER (WHERE balance IS NULL) FROM accounts)
SELECT CAST(rule_no AS INTEGER) AS rule_no, rule, table_name, violations, violations > 0 AS failed
FROM c ORDER BY rule_no
