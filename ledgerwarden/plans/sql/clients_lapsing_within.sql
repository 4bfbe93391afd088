-- Active clients whose first inactive day, found day by day, is within 30 days of 2026-07-01.
WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices),
last AS (SELECT c.client_id, max(i.invoice_date) AS last_invoice_date
         FROM live_clients c LEFT JOIN live_invoices i ON i.client_id = c.client_id GROUP BY c.client_id),
inactive AS (SELECT * FROM last WHERE last_invoice_date IS NULL OR last_invoice_date < DATE '2023-07-01'),
fate AS (
  SELECT l.*, CASE
    WHEN EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id) THEN 'leftover'
    WHEN l.client_id IN (SELECT client_id FROM inactive) AND l.amount IS NOT NULL AND l.invoice_date IS NOT NULL THEN 'inactive'
    WHEN l.client_id IN (SELECT client_id FROM inactive) THEN 'deleted'
    WHEN l.client_id IS NOT NULL AND l.amount IS NOT NULL AND l.invoice_date < DATE '2016-07-01' THEN 'expired'
    ELSE 'live' END AS fate
  FROM live_once l),
subjects AS (
  SELECT client_id, 'inactive' AS reason FROM inactive
  UNION ALL
  SELECT DISTINCT client_id, 'expired' FROM fate WHERE fate = 'expired'),
new_subjects AS (SELECT * FROM subjects s WHERE NOT EXISTS (SELECT 1 FROM archived_clients a WHERE a.client_id = s.client_id)),
days AS (SELECT CAST(DATE '2026-07-01' + CAST(k AS INTEGER) AS DATE) AS d FROM range(1, 31) t(k)),
active AS (SELECT * FROM last WHERE client_id NOT IN (SELECT client_id FROM inactive))
SELECT a.client_id, a.last_invoice_date, min(days.d) AS lapse_date
FROM active a JOIN days ON a.last_invoice_date < CAST(days.d - INTERVAL 36 MONTH AS DATE)
GROUP BY 1, 2
