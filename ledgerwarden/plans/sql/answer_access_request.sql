-- Everything held about the live clients with the address achats@courriel.test.
WITH meant AS (
  SELECT DISTINCT client_id, last_name, first_name, email, address, created_at AT TIME ZONE 'UTC' AS created_at
  FROM live_clients WHERE nfc_normalize(lower(trim(email, ' '))) = 'achats@courriel.test'),
people AS (SELECT DISTINCT * FROM archived_clients WHERE client_id IN (SELECT client_id FROM meant)),
own AS (SELECT anon_id, min(client_id) AS client_id FROM archived_clients GROUP BY anon_id HAVING count(DISTINCT client_id) = 1)
SELECT client_id, 'live_clients' AS table_name, client_id AS row_id, last_name, first_name, email, address, created_at,
       NULL::VARCHAR AS anon_id, NULL::DECIMAL(10, 2) AS amount, NULL::DATE AS invoice_date, NULL::TIMESTAMP AS archived_at
FROM meant
UNION ALL
SELECT client_id, 'live_invoices', invoice_id, NULL, NULL, NULL, NULL, NULL, NULL, amount, invoice_date, NULL
FROM (SELECT DISTINCT * FROM live_invoices) WHERE client_id IN (SELECT client_id FROM meant)
UNION ALL
SELECT client_id, 'archived_clients', client_id, NULL, NULL, NULL, NULL, NULL, anon_id, NULL, NULL, archived_at AT TIME ZONE 'UTC'
FROM people
UNION ALL
SELECT own.client_id, 'archived_invoices', a.invoice_id, NULL, NULL, NULL, NULL, NULL, a.anon_id, a.amount, a.invoice_date, a.archived_at AT TIME ZONE 'UTC'
FROM (SELECT DISTINCT * FROM archived_invoices) a JOIN own USING (anon_id) WHERE own.client_id IN (SELECT client_id FROM meant)
