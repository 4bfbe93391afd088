-- Values of a primary key, or archived pseudonyms, held by more than one row.
SELECT 'live_clients' AS table_name, 'client_id' AS column_name, CAST(client_id AS VARCHAR) AS value, count(*) AS occurrences
FROM live_clients WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1
UNION ALL SELECT 'live_invoices', 'invoice_id', CAST(invoice_id AS VARCHAR), count(*)
FROM live_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL SELECT 'archived_clients', 'client_id', CAST(client_id AS VARCHAR), count(*)
FROM archived_clients WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1
UNION ALL SELECT 'archived_invoices', 'invoice_id', CAST(invoice_id AS VARCHAR), count(*)
FROM archived_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL SELECT 'archived_clients', 'anon_id', anon_id, count(*)
FROM archived_clients WHERE anon_id IS NOT NULL GROUP BY anon_id HAVING count(*) > 1
