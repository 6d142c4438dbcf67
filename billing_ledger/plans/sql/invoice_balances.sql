-- Tenant invoices whose client exists, with total paid and remaining balance.
WITH paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id)
SELECT i.id AS invoice_id, i.user_id, i.client_id, i.invoice_number,
       c.name AS client_name, c.code AS client_code, i.amount,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(18,2)) AS paid_amount,
       CAST(i.amount - COALESCE(p.paid, 0) AS DECIMAL(18,2)) AS balance
FROM invoices i
JOIN practice_clients c ON c.id = i.client_id
LEFT JOIN paid p ON p.invoice_id = i.id
WHERE i.user_id IS NOT NULL AND i.user_id <> ''
