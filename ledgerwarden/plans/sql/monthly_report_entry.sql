-- The monthly run on 2026-07-01: the report file of June 2026.
WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices),
both_tiers AS (
  SELECT invoice_id, 'live' AS tier, invoice_date, amount FROM live_once l
  WHERE NOT EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id)
  UNION ALL
  SELECT invoice_id, 'archived' AS tier, invoice_date, amount FROM archived_invoices
),
countable AS (SELECT * FROM both_tiers WHERE amount IS NOT NULL AND invoice_date IS NOT NULL),
m AS (SELECT strftime(invoice_date, '%m') AS month, strftime(invoice_date, '%Y') AS year,
             CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
      FROM countable WHERE invoice_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY 1, 2),
lines AS (
  SELECT 1 AS line_no, 'Rapport généré le 01/07/26' AS line
  UNION ALL SELECT 2, 'Période : 06/26 au 06/26'
  UNION ALL SELECT 3, 'Mois, année, CA TTC'
  UNION ALL SELECT CAST(3 + row_number() OVER (ORDER BY year, month) AS INTEGER), month || ' ' || year || ' ' || CAST(revenue AS VARCHAR) FROM m)
SELECT 'report-26-06-to-26-06.txt' AS file_name, CAST(line_no AS INTEGER) AS line_no, line FROM lines
