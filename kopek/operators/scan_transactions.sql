-- Every stored transaction row, repeats included, unchanged.
SELECT tx_id, from_account_id, to_account_id, amount, tx_type, created_at FROM bank_transactions
