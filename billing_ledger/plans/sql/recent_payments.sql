-- The twelve latest payments of each tenant with invoice number and client name.
WITH r AS (
  SELECT i.user_id, p.id AS payment_id, i.invoice_number, c.name AS client_name, p.payment_date, p.amount, p.method,
         ROW_NUMBER() OVER (PARTITION BY i.user_id ORDER BY p.payment_date DESC, p.created_at DESC, p.id) AS position
  FROM payments p JOIN invoices i ON i.id = p.invoice_id JOIN practice_clients c ON c.id = i.client_id
  WHERE i.user_id IS NOT NULL AND i.user_id <> ''
)
SELECT user_id, CAST(position AS INTEGER) AS position, payment_id, invoice_number, client_name, payment_date, amount, method
FROM r WHERE position <= 12
