-- Per tenant for March 2026: sessions and fees, payments received, amounts still owed on invoices issued that month.
WITH paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id)
SELECT t.id AS user_id,
       (SELECT COUNT(*) FROM session_logs s WHERE s.user_id = t.id AND strftime(s.session_date, '%Y-%m') = '2026-03') AS session_count,
       CAST(COALESCE((SELECT SUM(s.fee_amount) FROM session_logs s WHERE s.user_id = t.id AND strftime(s.session_date, '%Y-%m') = '2026-03'), 0) AS DECIMAL(18,2)) AS billed_from_sessions,
       CAST(COALESCE((SELECT SUM(p.amount) FROM payments p JOIN invoices i ON i.id = p.invoice_id
                      WHERE i.user_id = t.id AND strftime(p.payment_date, '%Y-%m') = '2026-03'), 0) AS DECIMAL(18,2)) AS collected_from_payments,
       CAST(COALESCE((SELECT SUM(i.amount - COALESCE(pd.paid, 0)) FROM invoices i LEFT JOIN paid pd ON pd.invoice_id = i.id
                      WHERE i.user_id = t.id AND strftime(i.issue_date, '%Y-%m') = '2026-03'), 0) AS DECIMAL(18,2)) AS pending_for_month
FROM tenants t
