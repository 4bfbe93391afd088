-- Distinct live invoices dated before 2016-07-01.
SELECT DISTINCT invoice_id, client_id, amount, invoice_date FROM live_invoices WHERE invoice_date < DATE '2016-07-01'
