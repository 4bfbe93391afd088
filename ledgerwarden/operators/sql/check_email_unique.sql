-- Emails shared by several live clients once case and accents are ignored.
SELECT strip_accents(lower(email)) AS email_key, count(DISTINCT client_id) AS clients,
       list_sort(list(DISTINCT client_id)) AS client_ids
FROM live_clients WHERE email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT client_id) >= 2
