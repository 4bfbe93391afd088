-- Archived invoices as pseudonym, amount and date only.
SELECT anon_id, amount, invoice_date FROM archived_invoices
