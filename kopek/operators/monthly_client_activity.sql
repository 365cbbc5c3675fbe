-- Per (client, month): transactions sent and received and their rouble value.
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
  SELECT c.tx_id, c.from_account_id, c.to_account_id,
         CAST(CASE WHEN c.currency = 'RUB' THEN c.amount
              ELSE ROUND(CAST(c.amount AS DECIMAL(38,2)) * COALESCE(d.rate_to_rub, 90.0000), 2)
              END AS DECIMAL(15,2)) AS amount_rub
  FROM cur c
  LEFT JOIN rates d ON d.currency_code = c.currency AND d.effective_date = CAST(c.created_at AS DATE)),
mart2 AS (SELECT m.*, strftime(t.created_at, '%Y-%m') AS month FROM mart m JOIN tx t ON t.tx_id = m.tx_id),
sides AS (
  SELECT a.client_id, m.month, 1 AS s, 0 AS r, m.amount_rub AS sv, NULL AS rv
  FROM mart2 m JOIN accounts a ON a.account_id = m.from_account_id
  UNION ALL
  SELECT a.client_id, m.month, 0, 1, NULL, m.amount_rub
  FROM mart2 m JOIN accounts a ON a.account_id = m.to_account_id)
SELECT client_id, month, SUM(s) AS sent_count, SUM(r) AS received_count,
       CAST(COALESCE(SUM(sv), 0) AS DECIMAL(25,2)) AS sent_rub,
       CAST(COALESCE(SUM(rv), 0) AS DECIMAL(25,2)) AS received_rub
FROM sides WHERE client_id IS NOT NULL GROUP BY client_id, month
