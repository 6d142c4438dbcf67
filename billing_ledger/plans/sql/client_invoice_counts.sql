-- Lifetime invoice count per tenant client.
SELECT c.id AS client_id, c.user_id,
       (SELECT COUNT(*) FROM invoices i WHERE i.client_id = c.id AND i.user_id = c.user_id) AS invoice_count
FROM practice_clients c
WHERE c.user_id IS NOT NULL AND c.user_id <> ''
