-- Mart at each currency's latest rate, ignoring dates; no rate gives NULL.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
latest AS (
  SELECT currency_code, arg_max_null(rate_to_rub, (effective_date, rate_id)) AS rate_to_rub
  FROM currency_rates
  WHERE currency_code IS NOT NULL AND effective_date IS NOT NULL
  GROUP BY currency_code),
cur AS (
  SELECT t.*, COALESCE(s.currency, r.currency) AS currency
  FROM tx t
  LEFT JOIN accounts s ON t.from_account_id = s.account_id
  LEFT JOIN accounts r ON t.to_account_id = r.account_id)
SELECT c.tx_id, c.tx_type, c.currency AS final_currency,
       CAST(c.amount AS DECIMAL(15,2)) AS amount,
       CAST(CASE WHEN c.currency = 'RUB' THEN c.amount
            ELSE ROUND(CAST(c.amount AS DECIMAL(38,2)) * l.rate_to_rub, 2)
            END AS DECIMAL(15,2)) AS amount_rub
FROM cur c LEFT JOIN latest l ON l.currency_code = c.currency
