-- Accounts that appear as no sender and no receiver.
SELECT account_id, client_id, currency, opened_at
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM bank_transactions t
                  WHERE t.from_account_id = a.account_id OR t.to_account_id = a.account_id)
