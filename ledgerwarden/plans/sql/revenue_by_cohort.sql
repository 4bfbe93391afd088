-- Revenue per year of clients grouped by the year of their first invoice in either tier.
WITH owners AS (SELECT anon_id, min(client_id) AS client_id FROM archived_clients GROUP BY 1),
counted AS (
  SELECT DISTINCT l.invoice_id, 'c' || l.client_id AS who, l.invoice_date, l.amount FROM live_invoices l
  WHERE l.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id)
  UNION ALL
  SELECT a.invoice_id, coalesce('c' || o.client_id, 'a' || a.anon_id), a.invoice_date, a.amount
  FROM archived_invoices a LEFT JOIN owners o USING (anon_id)),
dated AS (
  SELECT *, strftime(invoice_date, '%Y') AS year, strftime(min(invoice_date) OVER (PARTITION BY who), '%Y') AS cohort
  FROM counted WHERE invoice_date IS NOT NULL AND amount IS NOT NULL)
SELECT cohort, year, count(DISTINCT who) AS clients, count(*) AS invoices, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM dated GROUP BY 1, 2
