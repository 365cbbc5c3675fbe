-- Per account: transactions sent and received and their unconverted totals.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
sent AS (SELECT from_account_id AS account_id, COUNT(*) AS n, SUM(amount) AS s
         FROM tx GROUP BY 1),
got AS (SELECT to_account_id AS account_id, COUNT(*) AS n, SUM(amount) AS s
        FROM tx GROUP BY 1)
SELECT a.account_id,
       COALESCE(sent.n, 0) AS sent_count,
       CAST(COALESCE(sent.s, 0) AS DECIMAL(25,2)) AS sent_amount,
       COALESCE(got.n, 0) AS received_count,
       CAST(COALESCE(got.s, 0) AS DECIMAL(25,2)) AS received_amount
FROM accounts a
LEFT JOIN sent ON sent.account_id = a.account_id
LEFT JOIN got ON got.account_id = a.account_id
