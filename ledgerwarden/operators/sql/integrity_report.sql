-- Number of findings of each integrity check.
SELECT 'columns' AS check_name, (SELECT count(*) FROM (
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
)) AS findings
UNION ALL
SELECT 'unique_keys' AS check_name, (SELECT count(*) FROM (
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
)) AS findings
UNION ALL
SELECT 'email_unique' AS check_name, (SELECT count(*) FROM (
SELECT strip_accents(lower(email)) AS email_key, count(DISTINCT client_id) AS clients,
       list_sort(list(DISTINCT client_id)) AS client_ids
FROM live_clients WHERE email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT client_id) >= 2
)) AS findings
UNION ALL
SELECT 'references' AS check_name, (SELECT count(*) FROM (
SELECT DISTINCT * FROM (
  SELECT 'live_invoices' AS table_name, invoice_id AS row_id, CAST(client_id AS VARCHAR) AS missing_key
  FROM live_invoices i WHERE client_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM live_clients c WHERE c.client_id = i.client_id)
  UNION ALL
  SELECT 'archived_invoices', invoice_id, anon_id
  FROM archived_invoices i WHERE anon_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM archived_clients c WHERE c.anon_id = i.anon_id)
)
)) AS findings
UNION ALL
SELECT 'both_tiers' AS check_name, (SELECT count(*) FROM (
WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices)
SELECT l.invoice_id, l.amount AS live_amount, a.amount AS archived_amount, l.invoice_date AS live_date,
       a.invoice_date AS archived_date, l.client_id AS live_client_id, c.client_id AS archived_client_id,
       coalesce(l.amount = a.amount AND l.invoice_date = a.invoice_date AND l.client_id = c.client_id, false) AS same_values
FROM live_once l JOIN archived_invoices a ON a.invoice_id = l.invoice_id
LEFT JOIN archived_clients c ON c.anon_id = a.anon_id
)) AS findings
