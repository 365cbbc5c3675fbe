-- Non-NULL text longer than its declared length, in code points.
SELECT 'too_long' AS rule, 'account_holders' AS table_name, 'gender' AS column_name,
       COUNT(*) FILTER (WHERE length(gender) > 1) AS violations FROM account_holders
UNION ALL SELECT 'too_long', 'accounts', 'account_number', COUNT(*) FILTER (WHERE length(account_number) > 20) FROM accounts
UNION ALL SELECT 'too_long', 'accounts', 'currency', COUNT(*) FILTER (WHERE length(currency) > 3) FROM accounts
UNION ALL SELECT 'too_long', 'currency_rates', 'currency_code', COUNT(*) FILTER (WHERE length(currency_code) > 3) FROM currency_rates
