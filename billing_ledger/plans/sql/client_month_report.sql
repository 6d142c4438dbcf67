-- Per tenant client for March 2026: sessions, lifetime invoices, invoiced, collected and pending amounts.
WITH paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id)
SELECT c.id AS client_id, c.user_id, c.name AS client_name,
       (SELECT COUNT(*) FROM session_logs s WHERE s.client_id = c.id AND s.user_id = c.user_id
          AND strftime(s.session_date, '%Y-%m') = '2026-03') AS session_count,
       (SELECT COUNT(*) FROM invoices i WHERE i.client_id = c.id AND i.user_id = c.user_id) AS invoice_count,
       CAST(COALESCE((SELECT SUM(i.amount) FROM invoices i WHERE i.client_id = c.id AND i.user_id = c.user_id
          AND strftime(i.issue_date, '%Y-%m') = '2026-03'), 0) AS DECIMAL(18,2)) AS invoiced_total,
       CAST(COALESCE((SELECT SUM(p.amount) FROM payments p JOIN invoices i ON i.id = p.invoice_id
          WHERE i.client_id = c.id AND i.user_id = c.user_id AND strftime(p.payment_date, '%Y-%m') = '2026-03'), 0) AS DECIMAL(18,2)) AS collected_total,
       CAST(COALESCE((SELECT SUM(i.amount - COALESCE(pd.paid, 0)) FROM invoices i LEFT JOIN paid pd ON pd.invoice_id = i.id
          WHERE i.client_id = c.id AND i.user_id = c.user_id AND strftime(i.issue_date, '%Y-%m') = '2026-03'), 0) AS DECIMAL(18,2)) AS pending_total
FROM practice_clients c
WHERE c.user_id IS NOT NULL AND c.user_id <> ''
