-- Live invoices of the month before 2026-07-01, repeats kept.
SELECT invoice_id, amount, invoice_date, client_id FROM live_invoices
WHERE invoice_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
