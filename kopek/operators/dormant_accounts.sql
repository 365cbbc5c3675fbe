-- Accounts whose latest transaction day is more than 180 days before the run date
-- (the day after the latest stored transaction).
WITH ends AS (
  SELECT from_account_id AS account_id, created_at FROM bank_transactions
  UNION ALL SELECT to_account_id, created_at FROM bank_transactions),
last AS (SELECT account_id, MAX(created_at) AS last_activity FROM ends
         WHERE account_id IS NOT NULL GROUP BY 1),
run AS (SELECT CAST(MAX(created_at) AS DATE) + 1 AS d FROM bank_transactions)
SELECT a.account_id, a.client_id, l.last_activity,
       CAST(run.d - CAST(l.last_activity AS DATE) AS INTEGER) AS days_idle
FROM accounts a JOIN last l ON l.account_id = a.account_id, run
WHERE run.d - CAST(l.last_activity AS DATE) > 180
