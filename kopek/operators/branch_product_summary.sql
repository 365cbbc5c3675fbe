-- Accounts, distinct holders and rouble balance per (branch, product).
WITH g AS (
  SELECT branch_id, product_id, COUNT(*) AS accounts, COUNT(DISTINCT client_id) AS holders,
         CAST(COALESCE(SUM(CASE WHEN currency = 'RUB' THEN balance END), 0) AS DECIMAL(25,2)) AS rub_balance
  FROM accounts GROUP BY branch_id, product_id)
SELECT g.branch_id, g.product_id, b.city, p.product_name, g.accounts, g.holders, g.rub_balance
FROM g
LEFT JOIN branches b ON b.branch_id = g.branch_id
LEFT JOIN products p ON p.product_id = g.product_id
