-- Per holder: rouble value sent from and received into their accounts.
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
sent AS (SELECT a.client_id, SUM(m.amount_rub) AS v FROM mart m
         JOIN accounts a ON a.account_id = m.from_account_id GROUP BY 1),
got AS (SELECT a.client_id, SUM(m.amount_rub) AS v FROM mart m
        JOIN accounts a ON a.account_id = m.to_account_id GROUP BY 1)
SELECT h.client_id, CAST(COALESCE(sent.v, 0) AS DECIMAL(25,2)) AS sent_rub,
       CAST(COALESCE(got.v, 0) AS DECIMAL(25,2)) AS received_rub
FROM account_holders h
LEFT JOIN sent ON sent.client_id = h.client_id
LEFT JOIN got ON got.client_id = h.client_id
