-- Pseudonyms that are not canonical UUIDs, and pseudonyms held by several archived clients.
SELECT DISTINCT * FROM (
  SELECT 'archived_clients' AS table_name, client_id AS row_id, 'anon_id' AS column_name, 'anon_id_format' AS problem
  FROM archived_clients
  WHERE NOT coalesce(regexp_full_match(anon_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
  UNION ALL
  SELECT 'archived_invoices', invoice_id, 'anon_id', 'anon_id_format' FROM archived_invoices
  WHERE NOT coalesce(regexp_full_match(anon_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
  UNION ALL
  SELECT 'archived_clients', client_id, 'anon_id', 'anon_id_reused' FROM archived_clients
  WHERE anon_id IN (SELECT anon_id FROM archived_clients WHERE anon_id IS NOT NULL GROUP BY anon_id HAVING count(*) > 1)
)
