-- Missing required values and over-long strings in the four tables.
SELECT DISTINCT * FROM (
  SELECT 'live_clients' AS table_name, client_id AS row_id, 'client_id' AS column_name, 'null' AS problem FROM live_clients WHERE client_id IS NULL
  UNION ALL SELECT 'live_clients', client_id, 'last_name', 'null' FROM live_clients WHERE last_name IS NULL
  UNION ALL SELECT 'live_clients', client_id, 'first_name', 'null' FROM live_clients WHERE first_name IS NULL
  UNION ALL SELECT 'live_clients', client_id, 'email', 'null' FROM live_clients WHERE email IS NULL
  UNION ALL SELECT 'live_clients', client_id, 'password_hash', 'null' FROM live_clients WHERE password_hash IS NULL
  UNION ALL SELECT 'live_clients', client_id, 'last_name', 'too_long' FROM live_clients WHERE length(last_name) > 100
  UNION ALL SELECT 'live_clients', client_id, 'first_name', 'too_long' FROM live_clients WHERE length(first_name) > 100
  UNION ALL SELECT 'live_clients', client_id, 'email', 'too_long' FROM live_clients WHERE length(email) > 255
  UNION ALL SELECT 'live_clients', client_id, 'password_hash', 'too_long' FROM live_clients WHERE length(password_hash) > 255
  UNION ALL SELECT 'live_invoices', invoice_id, 'invoice_id', 'null' FROM live_invoices WHERE invoice_id IS NULL
  UNION ALL SELECT 'live_invoices', invoice_id, 'amount', 'null' FROM live_invoices WHERE amount IS NULL
  UNION ALL SELECT 'live_invoices', invoice_id, 'invoice_date', 'null' FROM live_invoices WHERE invoice_date IS NULL
  UNION ALL SELECT 'live_invoices', invoice_id, 'client_id', 'null' FROM live_invoices WHERE client_id IS NULL
  UNION ALL SELECT 'archived_clients', client_id, 'client_id', 'null' FROM archived_clients WHERE client_id IS NULL
  UNION ALL SELECT 'archived_clients', client_id, 'anon_id', 'null' FROM archived_clients WHERE anon_id IS NULL
  UNION ALL SELECT 'archived_clients', client_id, 'anon_id', 'too_long' FROM archived_clients WHERE length(anon_id) > 36
  UNION ALL SELECT 'archived_invoices', invoice_id, 'invoice_id', 'null' FROM archived_invoices WHERE invoice_id IS NULL
  UNION ALL SELECT 'archived_invoices', invoice_id, 'anon_id', 'null' FROM archived_invoices WHERE anon_id IS NULL
  UNION ALL SELECT 'archived_invoices', invoice_id, 'amount', 'null' FROM archived_invoices WHERE amount IS NULL
  UNION ALL SELECT 'archived_invoices', invoice_id, 'invoice_date', 'null' FROM archived_invoices WHERE invoice_date IS NULL
  UNION ALL SELECT 'archived_invoices', invoice_id, 'anon_id', 'too_long' FROM archived_invoices WHERE length(anon_id) > 36
)
