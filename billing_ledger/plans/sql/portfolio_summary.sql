-- Per tenant lifetime client and invoice counts, pending and overdue invoices, collected and outstanding.
WITH paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id),
bal AS (
  SELECT i.user_id, i.due_date, COALESCE(p.paid, 0) AS paid, i.amount - COALESCE(p.paid, 0) AS balance
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
)
SELECT t.id AS user_id,
       (SELECT COUNT(*) FROM practice_clients c WHERE c.user_id = t.id) AS client_count,
       (SELECT COUNT(*) FROM bal b WHERE b.user_id = t.id) AS invoice_count,
       (SELECT COUNT(*) FROM bal b WHERE b.user_id = t.id AND b.balance > 0.001) AS pending_invoice_count,
       (SELECT COUNT(*) FROM bal b WHERE b.user_id = t.id AND b.balance > 0.001 AND b.due_date < DATE '2026-04-15') AS overdue_invoice_count,
       CAST(COALESCE((SELECT SUM(b.paid) FROM bal b WHERE b.user_id = t.id), 0) AS DECIMAL(18,2)) AS total_collected,
       CAST(COALESCE((SELECT SUM(b.balance) FROM bal b WHERE b.user_id = t.id), 0) AS DECIMAL(18,2)) AS total_outstanding
FROM tenants t
