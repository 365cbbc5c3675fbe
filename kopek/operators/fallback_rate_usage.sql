-- Per (month, currency), non-rouble transactions with their day's rate and on the fallback.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
rates AS (SELECT DISTINCT currency_code, effective_date FROM currency_rates),
cur AS (
  SELECT t.tx_id, t.created_at, COALESCE(s.currency, r.currency) AS currency
  FROM tx t
  LEFT JOIN accounts s ON t.from_account_id = s.account_id
  LEFT JOIN accounts r ON t.to_account_id = r.account_id)
SELECT strftime(c.created_at, '%Y-%m') AS month, c.currency,
       COUNT(*) FILTER (WHERE d.currency_code IS NOT NULL) AS with_rate,
       COUNT(*) FILTER (WHERE d.currency_code IS NULL) AS fallback
FROM cur c
LEFT JOIN rates d ON d.currency_code = c.currency AND d.effective_date = CAST(c.created_at AS DATE)
WHERE c.currency IS DISTINCT FROM 'RUB'
GROUP BY 1, 2
