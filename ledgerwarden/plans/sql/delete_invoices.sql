-- Live invoices left once complete invoices dated before 2016-07-01 are removed.
SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices
WHERE invoice_id NOT IN (SELECT invoice_id FROM live_invoices
                         WHERE invoice_date < DATE '2016-07-01' AND client_id IS NOT NULL AND amount IS NOT NULL)
