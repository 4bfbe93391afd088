-- Every invoice of both tiers once, with its tier.
WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices),
both_tiers AS (
  SELECT invoice_id, 'live' AS tier, invoice_date, amount FROM live_once l
  WHERE NOT EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id)
  UNION ALL
  SELECT invoice_id, 'archived' AS tier, invoice_date, amount FROM archived_invoices
),
countable AS (SELECT * FROM both_tiers WHERE amount IS NOT NULL AND invoice_date IS NOT NULL)
SELECT invoice_id, tier, invoice_date, amount FROM both_tiers
