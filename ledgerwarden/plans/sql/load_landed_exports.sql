-- Rows read, loaded and quarantined per landed table.
WITH viol AS (
SELECT table_name, row_id FROM (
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
)
UNION ALL
SELECT table_name, row_id FROM (
SELECT DISTINCT * FROM (
  SELECT 'live_invoices' AS table_name, invoice_id AS row_id, CAST(client_id AS VARCHAR) AS missing_key
  FROM live_invoices i WHERE client_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM live_clients c WHERE c.client_id = i.client_id)
  UNION ALL
  SELECT 'archived_invoices', invoice_id, anon_id
  FROM archived_invoices i WHERE anon_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM archived_clients c WHERE c.anon_id = i.anon_id)
)
))
SELECT 'live_clients' AS table_name,
       (SELECT count(*) FROM live_clients) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM live_clients)) - q.n AS rows_loaded,
       q.n AS rows_quarantined
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM live_clients) d
      WHERE EXISTS (SELECT 1 FROM viol v WHERE v.table_name = 'live_clients' AND v.row_id IS NOT DISTINCT FROM d.client_id)
         OR d.client_id IN (SELECT client_id FROM (SELECT DISTINCT * FROM live_clients) GROUP BY client_id HAVING count(*) > 1)) q
UNION ALL
SELECT 'live_invoices' AS table_name,
       (SELECT count(*) FROM live_invoices) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM live_invoices)) - q.n AS rows_loaded,
       q.n AS rows_quarantined
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM live_invoices) d
      WHERE EXISTS (SELECT 1 FROM viol v WHERE v.table_name = 'live_invoices' AND v.row_id IS NOT DISTINCT FROM d.invoice_id)
         OR d.invoice_id IN (SELECT invoice_id FROM (SELECT DISTINCT * FROM live_invoices) GROUP BY invoice_id HAVING count(*) > 1)) q
UNION ALL
SELECT 'archived_clients' AS table_name,
       (SELECT count(*) FROM archived_clients) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM archived_clients)) - q.n AS rows_loaded,
       q.n AS rows_quarantined
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM archived_clients) d
      WHERE EXISTS (SELECT 1 FROM viol v WHERE v.table_name = 'archived_clients' AND v.row_id IS NOT DISTINCT FROM d.client_id)
         OR d.client_id IN (SELECT client_id FROM (SELECT DISTINCT * FROM archived_clients) GROUP BY client_id HAVING count(*) > 1)) q
UNION ALL
SELECT 'archived_invoices' AS table_name,
       (SELECT count(*) FROM archived_invoices) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM archived_invoices)) - q.n AS rows_loaded,
       q.n AS rows_quarantined
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM archived_invoices) d
      WHERE EXISTS (SELECT 1 FROM viol v WHERE v.table_name = 'archived_invoices' AND v.row_id IS NOT DISTINCT FROM d.invoice_id)
         OR d.invoice_id IN (SELECT invoice_id FROM (SELECT DISTINCT * FROM archived_invoices) GROUP BY invoice_id HAVING count(*) > 1)) q
