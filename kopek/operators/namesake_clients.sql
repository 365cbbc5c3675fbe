-- Holders grouped by NFC, trimmed, space-collapsed, lower-cased name; groups of 2+.
WITH keyed AS (
  SELECT lower(trim(regexp_replace(nfc_normalize(full_name), '\s+', ' ', 'g'))) AS name_key,
         client_id
  FROM account_holders)
SELECT name_key, COUNT(*) AS client_count, list_sort(list(client_id)) AS client_ids
FROM keyed GROUP BY name_key HAVING COUNT(*) >= 2
