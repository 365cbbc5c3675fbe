-- The ten largest totals received per receiver name, ties by name.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
totals AS (
  SELECT c.full_name AS receiver_name, CAST(SUM(t.amount) AS DECIMAL(25,2)) AS total_received
  FROM tx t
  JOIN accounts a ON t.to_account_id = a.account_id
  JOIN account_holders c ON a.client_id = c.client_id
  GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_received DESC, receiver_name) AS INTEGER) AS rank,
       receiver_name, total_received
FROM totals
ORDER BY total_received DESC, receiver_name
LIMIT 10
