-- Monthly revenue over both tiers, each invoice once, from 2025-01-01 to 2025-12-31.
WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices),
both_tiers AS (
  SELECT invoice_id, 'live' AS tier, invoice_date, amount FROM live_once l
  WHERE NOT EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id)
  UNION ALL
  SELECT invoice_id, 'archived' AS tier, invoice_date, amount FROM archived_invoices
),
countable AS (SELECT * FROM both_tiers WHERE amount IS NOT NULL AND invoice_date IS NOT NULL)
SELECT strftime(invoice_date, '%m') AS month, strftime(invoice_date, '%Y') AS year,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM countable
WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
ORDER BY 2, 1
