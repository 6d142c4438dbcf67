-- Per tenant: invoices owing money and due before 2026-04-15, and what they owe.
WITH paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id),
bal AS (
  SELECT i.user_id, i.due_date, i.amount - COALESCE(p.paid, 0) AS balance
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
)
SELECT t.id AS user_id,
       (SELECT COUNT(*) FROM bal b WHERE b.user_id = t.id AND b.balance > 0.001 AND b.due_date < DATE '2026-04-15') AS overdue_count,
       CAST(COALESCE((SELECT SUM(b.balance) FROM bal b WHERE b.user_id = t.id AND b.balance > 0.001 AND b.due_date < DATE '2026-04-15'), 0) AS DECIMAL(18,2)) AS overdue_balance
FROM tenants t
