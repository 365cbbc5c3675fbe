-- Latest dated rate of each non-NULL code; ties to the highest rate_id.
SELECT currency_code,
       arg_max_null(effective_date, (effective_date, rate_id)) AS effective_date,
       arg_max_null(rate_id, (effective_date, rate_id)) AS rate_id,
       arg_max_null(rate_to_rub, (effective_date, rate_id)) AS rate_to_rub
FROM currency_rates
WHERE currency_code IS NOT NULL AND effective_date IS NOT NULL
GROUP BY currency_code
