-- Invoices present in both tiers and whether the two copies agree.
WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices)
SELECT l.invoice_id, l.amount AS live_amount, a.amount AS archived_amount, l.invoice_date AS live_date,
       a.invoice_date AS archived_date, l.client_id AS live_client_id, c.client_id AS archived_client_id,
       coalesce(l.amount = a.amount AND l.invoice_date = a.invoice_date AND l.client_id = c.client_id, false) AS same_values
FROM live_once l JOIN archived_invoices a ON a.invoice_id = l.invoice_id
LEFT JOIN archived_clients c ON c.anon_id = a.anon_id
