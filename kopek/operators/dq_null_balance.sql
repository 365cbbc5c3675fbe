-- Accounts whose balance is NULL.
SELECT 'null_balance' AS rule, 'accounts' AS table_name, 'balance' AS column_name,
       COUNT(*) FILTER (WHERE balance IS NULL) AS violations
FROM accounts
