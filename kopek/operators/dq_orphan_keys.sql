-- Stored child rows whose non-NULL foreign key has no parent row.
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
