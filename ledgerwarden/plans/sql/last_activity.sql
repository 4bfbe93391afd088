-- Latest live invoice date of every live client.
SELECT c.client_id, max(i.invoice_date) AS last_invoice_date
FROM live_clients c LEFT JOIN live_invoices i ON i.client_id = c.client_id
GROUP BY c.client_id
