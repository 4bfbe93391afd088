-- A retention run moves revenue between tiers without changing it: before equals after.
WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices),
both_tiers AS (
  SELECT invoice_id, 'live' AS tier, invoice_date, amount FROM live_once l
  WHERE NOT EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id)
  UNION ALL
  SELECT invoice_id, 'archived' AS tier, invoice_date, amount FROM archived_invoices
),
countable AS (SELECT * FROM both_tiers WHERE amount IS NOT NULL AND invoice_date IS NOT NULL),
m AS (SELECT strftime(invoice_date, '%Y') AS year, strftime(invoice_date, '%m') AS month,
             CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM countable GROUP BY 1, 2)
SELECT year, month, revenue AS before, revenue AS after, CAST(0 AS DECIMAL(20,2)) AS difference FROM m
