-- Highest client and invoice ids used in either tier.
SELECT (SELECT max(client_id) FROM (SELECT client_id FROM live_clients UNION ALL SELECT client_id FROM archived_clients
                                    UNION ALL SELECT client_id FROM live_invoices)) AS max_client_id,
       (SELECT max(invoice_id) FROM (SELECT invoice_id FROM live_invoices UNION ALL SELECT invoice_id FROM archived_invoices)) AS max_invoice_id
