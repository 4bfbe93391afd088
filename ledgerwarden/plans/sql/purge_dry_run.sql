-- Per year, what the purge at 2026-07-01 (cutoff 2016-07-01) would delete.
WITH latest AS (SELECT anon_id, max(invoice_date) AS latest FROM archived_invoices GROUP BY anon_id),
gone_clients AS (
  SELECT strftime(coalesce(l.latest, CAST(c.archived_at AT TIME ZONE 'UTC' AS DATE)), '%Y') AS year
  FROM archived_clients c LEFT JOIN latest l ON l.anon_id = c.anon_id
  WHERE CASE WHEN l.latest IS NOT NULL THEN l.latest < DATE '2016-07-01'
             ELSE coalesce(CAST(c.archived_at AT TIME ZONE 'UTC' AS DATE) < DATE '2016-07-01', false) END),
gone_invoices AS (SELECT strftime(invoice_date, '%Y') AS year, amount FROM archived_invoices WHERE invoice_date < DATE '2016-07-01'),
years AS (SELECT year FROM gone_clients UNION SELECT year FROM gone_invoices)
SELECT y.year,
       (SELECT count(*) FROM gone_invoices g WHERE g.year = y.year) AS invoices,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) FROM gone_invoices g WHERE g.year = y.year) AS amount,
       (SELECT count(*) FROM gone_clients g WHERE g.year = y.year) AS clients
FROM years y
