-- Days between each code's first and last rated day that have no row of that code.
WITH dated AS (SELECT currency_code, effective_date FROM currency_rates
               WHERE currency_code IS NOT NULL AND effective_date IS NOT NULL),
spans AS (SELECT currency_code, MIN(effective_date) AS first, MAX(effective_date) AS last
          FROM dated GROUP BY 1),
days AS (SELECT currency_code, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
         FROM spans)
SELECT d.currency_code, d.day FROM days d
WHERE NOT EXISTS (SELECT 1 FROM dated x WHERE x.currency_code = d.currency_code
                  AND x.effective_date = d.day)
