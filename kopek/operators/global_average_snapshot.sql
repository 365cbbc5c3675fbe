-- Mean amount over distinct transactions, half-up to six places.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions)
SELECT CAST(ROUND(CAST(SUM(amount) AS DECIMAL(38,10)) / COUNT(*), 6) AS DECIMAL(19,6)) AS global_avg
FROM tx
