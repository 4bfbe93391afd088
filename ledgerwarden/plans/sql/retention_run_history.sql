-- Clients, invoices and money archived per UTC run day.
WITH c AS (SELECT CAST(archived_at AT TIME ZONE 'UTC' AS DATE) AS run_date, count(*) AS clients FROM archived_clients GROUP BY 1),
i AS (SELECT CAST(archived_at AT TIME ZONE 'UTC' AS DATE) AS run_date, count(*) AS invoices, sum(amount) AS amount
      FROM archived_invoices GROUP BY 1)
SELECT coalesce(c.run_date, i.run_date) AS run_date, coalesce(clients, 0) AS clients, coalesce(invoices, 0) AS invoices,
       CAST(coalesce(amount, 0) AS DECIMAL(20,2)) AS amount
FROM c FULL OUTER JOIN i ON c.run_date IS NOT DISTINCT FROM i.run_date
