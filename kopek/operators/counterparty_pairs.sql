-- The hundred (sender, receiver) pairs with the most transactions.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions)
SELECT from_account_id, to_account_id, COUNT(*) AS tx_count,
       CAST(SUM(amount) AS DECIMAL(25,2)) AS total_amount
FROM tx WHERE from_account_id IS NOT NULL AND to_account_id IS NOT NULL
GROUP BY 1, 2
ORDER BY tx_count DESC, total_amount DESC, from_account_id, to_account_id
LIMIT 100
