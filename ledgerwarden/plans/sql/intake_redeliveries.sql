-- Messages delivered more than once, and whether every copy is equal.
SELECT intake_id, count(*) AS deliveries, min(received_at AT TIME ZONE 'UTC') AS first_at, max(received_at AT TIME ZONE 'UTC') AS last_at,
       count(DISTINCT (client_id, amount_text, invoice_date_text)) = 1 AS same_content
FROM invoice_intake GROUP BY intake_id HAVING count(*) >= 2
