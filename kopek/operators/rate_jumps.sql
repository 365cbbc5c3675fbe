-- Deduplicated daily rates that moved more than 2% (rounded to six places) from the
-- code's previous rated day.
WITH d AS (
  SELECT currency_code, effective_date, arg_max_null(rate_to_rub, rate_id) AS rate_to_rub
  FROM currency_rates GROUP BY currency_code, effective_date),
v AS (SELECT * FROM d WHERE currency_code IS NOT NULL AND effective_date IS NOT NULL
      AND rate_to_rub IS NOT NULL),
p AS (SELECT *, LAG(effective_date) OVER w AS prev_date, LAG(rate_to_rub) OVER w AS prev_rate
      FROM v WINDOW w AS (PARTITION BY currency_code ORDER BY effective_date))
SELECT currency_code, effective_date, prev_date, prev_rate, rate_to_rub,
       ROUND(CAST(rate_to_rub - prev_rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) * 100, 6) AS change_pct
FROM p WHERE prev_rate IS NOT NULL AND prev_rate <> 0
  AND abs(ROUND(CAST(rate_to_rub - prev_rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) * 100, 6)) > 2
