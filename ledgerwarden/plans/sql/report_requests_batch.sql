-- Every valid stored request rendered as its report lines, dated by its own request day.
WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices),
both_tiers AS (
  SELECT invoice_id, 'live' AS tier, invoice_date, amount FROM live_once l
  WHERE NOT EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id)
  UNION ALL
  SELECT invoice_id, 'archived' AS tier, invoice_date, amount FROM archived_invoices
),
countable AS (SELECT * FROM both_tiers WHERE amount IS NOT NULL AND invoice_date IS NOT NULL),
months AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_day, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
           FROM countable GROUP BY 1),
req AS (SELECT request_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS run_date, args FROM report_requests
        WHERE len(args) <= 2
    AND (len(args) <> 1 OR (regexp_full_match(args[1], '[0-9]{6}') AND CAST(substr(args[1], 5, 2) AS INTEGER) BETWEEN 1 AND 12))
    AND (len(args) <> 2 OR (regexp_full_match(args[1], '[0-9]{4}-[0-9]{2}') AND regexp_full_match(args[2], '[0-9]{4}-[0-9]{2}')
         AND CAST(substr(args[1], 6, 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(substr(args[2], 6, 2) AS INTEGER) BETWEEN 1 AND 12))),
per AS (
  SELECT request_id, run_date,
    CASE WHEN len(args) = 0 THEN CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE)
         WHEN len(args) = 1 THEN make_date(CAST(substr(args[1], 1, 4) AS INTEGER), CAST(substr(args[1], 5, 2) AS INTEGER), 1)
         ELSE CAST(args[1] || '-01' AS DATE) END AS first_day,
    CASE WHEN len(args) = 0 THEN CAST(date_trunc('month', run_date) - INTERVAL 1 DAY AS DATE)
         WHEN len(args) = 1 THEN last_day(make_date(CAST(substr(args[1], 1, 4) AS INTEGER), CAST(substr(args[1], 5, 2) AS INTEGER), 1))
         ELSE last_day(CAST(args[2] || '-01' AS DATE)) END AS last_day
  FROM req),
body AS (SELECT p.request_id, m.month_day, m.revenue FROM per p JOIN months m ON m.month_day BETWEEN p.first_day AND p.last_day)
SELECT request_id, 1 AS line_no, 'Rapport généré le ' || strftime(run_date, '%d/%m/%y') AS line FROM per
UNION ALL SELECT request_id, 2, 'Période : ' || strftime(first_day, '%m/%y') || ' au ' || strftime(last_day, '%m/%y') FROM per
UNION ALL SELECT request_id, 3, 'Mois, année, CA TTC' FROM per
UNION ALL SELECT request_id, CAST(3 + row_number() OVER (PARTITION BY request_id ORDER BY month_day) AS INTEGER),
                 strftime(month_day, '%m') || ' ' || strftime(month_day, '%Y') || ' ' || CAST(revenue AS VARCHAR) FROM body
