-- Holders whose id is not among the non-NULL account owners.
SELECT full_name, email, registration_date
FROM account_holders
WHERE client_id NOT IN (SELECT client_id FROM accounts WHERE client_id IS NOT NULL)
