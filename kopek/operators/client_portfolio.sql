-- Each holder with a map account_number -> balance; the higher account_id wins a number.
WITH per_number AS (
  SELECT client_id, account_number, arg_max_null(balance, account_id) AS balance
  FROM accounts WHERE client_id IS NOT NULL
  GROUP BY client_id, account_number),
per_client AS (
  SELECT client_id, MAP(list(account_number), list(balance)) AS accounts
  FROM per_number GROUP BY client_id)
SELECT h.client_id, h.full_name, h.email,
       COALESCE(p.accounts, MAP([]::VARCHAR[], []::DECIMAL(15,2)[])) AS accounts
FROM account_holders h LEFT JOIN per_client p ON p.client_id = h.client_id
