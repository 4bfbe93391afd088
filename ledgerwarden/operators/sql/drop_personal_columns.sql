-- The live invoice table without its personal column.
SELECT invoice_id, amount, invoice_date FROM live_invoices
