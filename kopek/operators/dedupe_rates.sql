-- One rate per (code, day), NULL a value of its own; the highest rate_id wins.
SELECT currency_code, effective_date, max(rate_id) AS rate_id,
       arg_max_null(rate_to_rub, rate_id) AS rate_to_rub
FROM currency_rates
GROUP BY currency_code, effective_date
