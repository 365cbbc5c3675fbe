-- Consecutive ids from 1 by registration date (NULL last), then client_id.
SELECT client_id,
       ROW_NUMBER() OVER (ORDER BY registration_date ASC NULLS LAST, client_id) AS new_id
FROM account_holders
