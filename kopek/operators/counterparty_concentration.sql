-- Per receiver: distinct senders, total received and the largest sender's share.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
pairs AS (SELECT to_account_id, from_account_id, SUM(amount) AS pair_total FROM tx
          WHERE from_account_id IS NOT NULL AND to_account_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY to_account_id
                                        ORDER BY pair_total DESC, from_account_id) AS rn,
                  COUNT(*) OVER (PARTITION BY to_account_id) AS senders,
                  SUM(pair_total) OVER (PARTITION BY to_account_id) AS total
           FROM pairs)
SELECT to_account_id, senders, CAST(total AS DECIMAL(25,2)) AS total_received,
       from_account_id AS top_sender, CAST(pair_total AS DECIMAL(25,2)) AS top_sender_amount,
       CASE WHEN total > 0 THEN CAST(pair_total AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM ranked WHERE rn = 1
