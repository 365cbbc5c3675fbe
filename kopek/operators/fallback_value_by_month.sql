-- Per (month, currency): non-rouble transactions priced at the fallback rate.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
rates AS (
  SELECT currency_code, effective_date, arg_max_null(rate_to_rub, rate_id) AS rate_to_rub
  FROM currency_rates GROUP BY currency_code, effective_date),
cur AS (
  SELECT t.*, COALESCE(s.currency, r.currency) AS currency
  FROM tx t
  LEFT JOIN accounts s ON t.from_account_id = s.account_id
  LEFT JOIN accounts r ON t.to_account_id = r.account_id)
SELECT strftime(c.created_at, '%Y-%m') AS month, c.currency, COUNT(*) AS transactions,
       CAST(SUM(c.amount) AS DECIMAL(25,2)) AS original_total,
       CAST(SUM(ROUND(CAST(c.amount AS DECIMAL(38,2)) * 90.0000, 2)) AS DECIMAL(25,2)) AS amount_rub_total
FROM cur c
LEFT JOIN rates d ON d.currency_code = c.currency AND d.effective_date = CAST(c.created_at AS DATE)
WHERE d.currency_code IS NULL AND c.currency IS DISTINCT FROM 'RUB'
GROUP BY 1, 2
