-- Lifetime sum of invoice balances per tenant client; 0 without invoices.
WITH paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id),
bal AS (
  SELECT i.client_id, i.user_id, i.amount - COALESCE(p.paid, 0) AS balance
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
)
SELECT c.id AS client_id, c.user_id,
       CAST(COALESCE((SELECT SUM(b.balance) FROM bal b WHERE b.client_id = c.id AND b.user_id = c.user_id), 0) AS DECIMAL(18,2)) AS outstanding
FROM practice_clients c
WHERE c.user_id IS NOT NULL AND c.user_id <> ''
