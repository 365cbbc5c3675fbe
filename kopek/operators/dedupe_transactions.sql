-- One row per tx_id; copies are equal in every column.
SELECT DISTINCT tx_id, from_account_id, to_account_id, amount, tx_type, created_at
FROM bank_transactions
