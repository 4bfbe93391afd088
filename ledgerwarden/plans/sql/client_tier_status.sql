-- Where each known client stands at 2026-07-01.
WITH last AS (SELECT c.client_id, max(i.invoice_date) AS last_invoice_date
              FROM live_clients c LEFT JOIN live_invoices i ON i.client_id = c.client_id GROUP BY c.client_id),
la AS (SELECT anon_id, max(invoice_date) AS last_archived_invoice FROM archived_invoices GROUP BY anon_id),
arch AS (SELECT c.client_id, c.anon_id, la.last_archived_invoice FROM archived_clients c LEFT JOIN la ON la.anon_id = c.anon_id)
SELECT coalesce(l.client_id, a.client_id) AS client_id,
       l.client_id IS NOT NULL AS in_live, a.client_id IS NOT NULL AS in_archive, a.anon_id,
       l.last_invoice_date AS last_live_invoice, a.last_archived_invoice,
       CASE WHEN l.client_id IS NULL THEN 'archived'
            WHEN l.last_invoice_date IS NULL OR l.last_invoice_date < DATE '2023-07-01' THEN 'inactive'
            ELSE 'active' END AS status
FROM last l FULL OUTER JOIN arch a ON l.client_id = a.client_id
