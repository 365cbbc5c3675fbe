-- Ten smallest tx_ids whose amount is strictly above the exact mean.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
s AS (SELECT SUM(amount) AS total, COUNT(*) AS n FROM tx)
SELECT t.tx_id, t.amount,
       CAST(ROUND(CAST(s.total AS DECIMAL(38,10)) / s.n, 6) AS DECIMAL(19,6)) AS global_avg
FROM tx t, s
WHERE CAST(t.amount AS DECIMAL(38,2)) * s.n > s.total
ORDER BY t.tx_id
LIMIT 10
