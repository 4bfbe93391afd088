-- Landed live invoices with repeated deliveries collapsed.
SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices
