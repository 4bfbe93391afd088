-- Archived invoices in groups of at least 5 pseudonyms, each at the finest level that has one.
WITH one AS (
  SELECT *, count(DISTINCT anon_id) OVER (PARTITION BY invoice_date, amount) >= 5 AS done FROM archived_invoices),
two AS (
  SELECT *, date_trunc('month', invoice_date) AS m, floor(amount / 10) * 10 AS tens FROM one WHERE NOT done),
two_done AS (
  SELECT *, count(DISTINCT anon_id) OVER (PARTITION BY m, tens) >= 5 AS done2 FROM two),
three AS (
  SELECT *, date_trunc('year', invoice_date) AS y, floor(amount / 100) * 100 AS hundreds FROM two_done WHERE NOT done2)
SELECT 1 AS level, invoice_date AS period_start, CAST(amount AS DECIMAL(12,2)) AS amount_from,
       count(*) AS invoices, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM one WHERE done GROUP BY 2, 3
UNION ALL
SELECT 2, CAST(m AS DATE), CAST(tens AS DECIMAL(12,2)), count(*), CAST(sum(amount) AS DECIMAL(20,2))
FROM two_done WHERE done2 GROUP BY 2, 3
UNION ALL
SELECT 3, CAST(y AS DATE), CAST(hundreds AS DECIMAL(12,2)), count(*), CAST(sum(amount) AS DECIMAL(20,2))
FROM three GROUP BY 2, 3 HAVING count(DISTINCT anon_id) >= 5
