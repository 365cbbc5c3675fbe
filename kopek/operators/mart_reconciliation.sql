-- One-row reconciliation of the mart with its distinct source transactions.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
rates AS (
  SELECT currency_code, effective_date, arg_max_null(rate_to_rub, rate_id) AS rate_to_rub
  FROM currency_rates GROUP BY currency_code, effective_date),
cur AS (
  SELECT t.*, COALESCE(s.currency, r.currency) AS currency
  FROM tx t
  LEFT JOIN accounts s ON t.from_account_id = s.account_id
  LEFT JOIN accounts r ON t.to_account_id = r.account_id),
mart AS (
  SELECT c.tx_id, c.created_at, c.tx_type, c.currency, c.amount AS original_amount,
         CAST(CASE WHEN c.currency = 'RUB' THEN c.amount
              ELSE ROUND(CAST(c.amount AS DECIMAL(38,2)) * COALESCE(d.rate_to_rub, 90.0000), 2)
              END AS DECIMAL(15,2)) AS amount_rub
  FROM cur c
  LEFT JOIN rates d ON d.currency_code = c.currency AND d.effective_date = CAST(c.created_at AS DATE))
SELECT (SELECT COUNT(*) FROM tx) AS source_tx,
       (SELECT COUNT(*) FROM mart) AS mart_rows,
       (SELECT COUNT(*) FROM tx WHERE tx_id NOT IN (SELECT tx_id FROM mart)) AS missing,
       (SELECT COUNT(*) FROM mart WHERE tx_id NOT IN (SELECT tx_id FROM tx)) AS extra,
       (SELECT CAST(SUM(amount) AS DECIMAL(25,2)) FROM tx) AS source_amount,
       (SELECT CAST(SUM(original_amount) AS DECIMAL(25,2)) FROM mart) AS mart_amount,
       (SELECT COUNT(*) FROM mart WHERE currency = 'RUB' AND amount_rub IS DISTINCT FROM original_amount) AS rub_changed
