-- Per client: accounts, balances after all postings valued in roubles, unpriced accounts.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
legs AS (
  SELECT to_account_id AS account_id, amount AS delta FROM tx
  WHERE tx_type IN ('cash_deposit', 'transfer') AND to_account_id IS NOT NULL
  UNION ALL
  SELECT from_account_id, -amount FROM tx
  WHERE tx_type IN ('cash_withdrawal', 'transfer', 'payment') AND from_account_id IS NOT NULL),
d AS (SELECT account_id, SUM(delta) AS delta FROM legs GROUP BY account_id),
bal AS (SELECT a.account_id, a.client_id, a.currency,
               CAST(a.balance + COALESCE(d.delta, 0) AS DECIMAL(25,2)) AS balance
        FROM accounts a LEFT JOIN d ON d.account_id = a.account_id
        WHERE a.client_id IS NOT NULL),
latest AS (
  SELECT currency_code, arg_max_null(rate_to_rub, (effective_date, rate_id)) AS rate_to_rub
  FROM currency_rates WHERE currency_code IS NOT NULL AND effective_date IS NOT NULL
  GROUP BY currency_code),
v AS (SELECT b.client_id, b.balance,
             CASE WHEN b.currency = 'RUB' THEN b.balance
                  ELSE ROUND(CAST(b.balance AS DECIMAL(38,2)) * l.rate_to_rub, 2) END AS value
      FROM bal b LEFT JOIN latest l ON l.currency_code = b.currency)
SELECT client_id, COUNT(*) AS accounts,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(25,2)) AS balance_rub,
       COUNT(*) FILTER (WHERE balance IS NOT NULL AND value IS NULL) AS unpriced_accounts
FROM v GROUP BY client_id
