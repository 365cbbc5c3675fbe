-- Each transaction's rate on its own calendar day, else 90.0000 with found = false.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
rates AS (
  SELECT currency_code, effective_date, arg_max_null(rate_to_rub, rate_id) AS rate_to_rub
  FROM currency_rates GROUP BY currency_code, effective_date),
cur AS (
  SELECT t.tx_id, CAST(t.created_at AS DATE) AS tx_day,
         COALESCE(s.currency, r.currency) AS currency
  FROM tx t
  LEFT JOIN accounts s ON t.from_account_id = s.account_id
  LEFT JOIN accounts r ON t.to_account_id = r.account_id)
SELECT c.tx_id, c.currency, c.tx_day,
       CAST(CASE WHEN d.currency_code IS NOT NULL THEN d.rate_to_rub ELSE 90.0000 END AS DECIMAL(10,4)) AS rate,
       d.currency_code IS NOT NULL AS found
FROM cur c
LEFT JOIN rates d ON d.currency_code = c.currency AND d.effective_date = c.tx_day
