-- NULLs in columns declared NOT NULL or primary key.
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
