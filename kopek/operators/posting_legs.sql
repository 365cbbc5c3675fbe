-- Credit legs for deposits and transfers, debit legs for withdrawals, transfers and payments.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions)
SELECT tx_id, 'credit' AS leg, to_account_id AS account_id, CAST(amount AS DECIMAL(15,2)) AS delta
FROM tx WHERE tx_type IN ('cash_deposit', 'transfer') AND to_account_id IS NOT NULL
UNION ALL
SELECT tx_id, 'debit', from_account_id, CAST(-amount AS DECIMAL(15,2))
FROM tx WHERE tx_type IN ('cash_withdrawal', 'transfer', 'payment') AND from_account_id IS NOT NULL
