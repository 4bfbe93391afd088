-- Archive rows past total retention at 2026-07-01 (cutoff 2016-07-01).
WITH latest AS (SELECT anon_id, max(invoice_date) AS latest FROM archived_invoices GROUP BY anon_id)
SELECT 'archived_clients' AS table_name, c.client_id AS row_id, c.anon_id
FROM archived_clients c LEFT JOIN latest l ON l.anon_id = c.anon_id
WHERE CASE WHEN l.latest IS NOT NULL THEN l.latest < DATE '2016-07-01'
           ELSE coalesce(CAST(c.archived_at AT TIME ZONE 'UTC' AS DATE) < DATE '2016-07-01', false) END
UNION ALL
SELECT 'archived_invoices', invoice_id, anon_id FROM archived_invoices WHERE invoice_date < DATE '2016-07-01'
