-- Row counts of the catalog tables after loading the stored base tables.
SELECT 'branches' AS table_name, COUNT(*) AS row_count FROM branches
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'account_holders', COUNT(*) FROM account_holders
UNION ALL SELECT 'accounts', COUNT(*) FROM accounts
UNION ALL SELECT 'bank_transactions', COUNT(*) FROM bank_transactions
UNION ALL SELECT 'currency_rates', COUNT(*) FROM currency_rates
UNION ALL SELECT 'ledger_ops', COUNT(*) FROM ledger_ops
