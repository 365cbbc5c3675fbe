-- Per stored tx_type: stored rows, distinct transactions and their unconverted total.
WITH d AS (SELECT DISTINCT * FROM bank_transactions),
s AS (SELECT tx_type, COUNT(*) AS stored_rows FROM bank_transactions GROUP BY 1),
t AS (SELECT tx_type, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(25,2)) AS total_amount
      FROM d GROUP BY 1)
SELECT s.tx_type, s.stored_rows, t.transactions, t.total_amount
FROM s JOIN t ON s.tx_type IS NOT DISTINCT FROM t.tx_type
