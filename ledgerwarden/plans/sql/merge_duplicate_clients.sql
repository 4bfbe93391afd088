-- Live clients whose email an earlier client already has, and what passes to that client.
WITH keyed AS (
  SELECT client_id, min(client_id) OVER (PARTITION BY strip_accents(lower(email))) AS kept_client_id
  FROM live_clients WHERE email LIKE '%@%'),
merged AS (SELECT client_id, min(kept_client_id) AS kept_client_id FROM keyed WHERE client_id <> kept_client_id GROUP BY client_id),
invoices AS (SELECT DISTINCT invoice_id, amount, client_id FROM live_invoices)
SELECT m.client_id, m.kept_client_id, count(i.invoice_id) AS invoices_moved,
       CAST(coalesce(sum(i.amount), 0) AS DECIMAL(20, 2)) AS amount_moved
FROM merged m LEFT JOIN invoices i USING (client_id) GROUP BY ALL
