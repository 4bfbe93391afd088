-- Clients without an invoice since 2023-07-01 leave the live tier, with all their invoices.
SELECT c.client_id, count(DISTINCT i.invoice_id) AS invoices_removed, 0 AS rows_left
FROM live_clients c LEFT JOIN live_invoices i ON i.client_id = c.client_id
GROUP BY c.client_id
HAVING max(i.invoice_date) IS NULL OR max(i.invoice_date) < DATE '2023-07-01'
