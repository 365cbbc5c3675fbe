-- Clients that share an email, apart from case and outer white space, as one record.
WITH h AS (
  SELECT *, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS address
  FROM account_holders),
g AS (SELECT *, min(client_id) OVER (PARTITION BY address, CASE WHEN address IS NULL THEN client_id END)
        AS merged_id FROM h),
owned AS (
  SELECT g.merged_id, count(*) AS n FROM accounts a JOIN g ON a.client_id = g.client_id GROUP BY 1)
SELECT g.merged_id AS client_id,
       first(full_name ORDER BY client_id) FILTER (full_name IS NOT NULL) AS full_name,
       first(email ORDER BY client_id) FILTER (email IS NOT NULL) AS email,
       first(gender ORDER BY client_id) FILTER (gender IS NOT NULL) AS gender,
       first(birth_date ORDER BY client_id) FILTER (birth_date IS NOT NULL) AS birth_date,
       first(registration_date ORDER BY client_id) FILTER (registration_date IS NOT NULL)
         AS registration_date,
       list(client_id ORDER BY client_id) AS merged_ids,
       coalesce(any_value(owned.n), 0) AS accounts
FROM g LEFT JOIN owned ON owned.merged_id = g.merged_id
GROUP BY g.merged_id
