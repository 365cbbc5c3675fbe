-- Each distinct transaction's currency: the sender account's, else the receiver's.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions)
SELECT t.tx_id, t.from_account_id, t.to_account_id,
       COALESCE(s.currency, r.currency) AS currency
FROM tx t
LEFT JOIN accounts s ON t.from_account_id = s.account_id
LEFT JOIN accounts r ON t.to_account_id = r.account_id
