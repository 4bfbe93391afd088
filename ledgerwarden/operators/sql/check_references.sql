-- Invoices whose owner is missing in their tier.
SELECT DISTINCT * FROM (
  SELECT 'live_invoices' AS table_name, invoice_id AS row_id, CAST(client_id AS VARCHAR) AS missing_key
  FROM live_invoices i WHERE client_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM live_clients c WHERE c.client_id = i.client_id)
  UNION ALL
  SELECT 'archived_invoices', invoice_id, anon_id
  FROM archived_invoices i WHERE anon_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM archived_clients c WHERE c.anon_id = i.anon_id)
)
