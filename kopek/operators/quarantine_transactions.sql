-- Each distinct transaction with status and the first failed check, in rule order.
WITH tx AS (SELECT DISTINCT * FROM bank_transactions),
r AS (
  SELECT t.tx_id,
         CASE WHEN t.created_at IS NULL THEN 'missing_created_at'
              WHEN t.amount <= 0 THEN 'nonpositive_amount'
              WHEN t.from_account_id IS NOT NULL
                   AND t.from_account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_sender'
              WHEN t.to_account_id IS NOT NULL
                   AND t.to_account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_receiver'
         END AS reason
  FROM tx t)
SELECT tx_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason FROM r
