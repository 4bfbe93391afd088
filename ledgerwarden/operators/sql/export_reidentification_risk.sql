-- Per year, archived invoices whose date and amount pair is unique.
WITH pairs AS (SELECT invoice_date, amount, count(*) AS n FROM archived_invoices GROUP BY 1, 2)
SELECT strftime(invoice_date, '%Y') AS year, CAST(sum(n) AS BIGINT) AS invoices,
       count(*) FILTER (WHERE n = 1) AS unique_pairs,
       CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / sum(n) AS unique_share
FROM pairs GROUP BY 1
