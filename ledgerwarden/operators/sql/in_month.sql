-- Live invoices of February 2024, repeats kept.
SELECT invoice_id, amount, invoice_date, client_id FROM live_invoices
WHERE invoice_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
