-- Stored transaction rows (repeats included) with amount <= 0.
SELECT 'nonpositive_amount' AS rule, 'bank_transactions' AS table_name, 'amount' AS column_name,
       COUNT(*) FILTER (WHERE amount <= 0) AS violations
FROM bank_transactions
