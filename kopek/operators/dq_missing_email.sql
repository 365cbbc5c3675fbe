-- Holders whose email is NULL or exactly empty.
SELECT 'missing_email' AS rule, 'account_holders' AS table_name, 'email' AS column_name,
       COUNT(*) FILTER (WHERE email IS NULL OR email = '') AS violations
FROM account_holders
