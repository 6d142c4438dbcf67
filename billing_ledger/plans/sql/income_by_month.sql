-- monthly_metrics for every tenant and each month from 2023-04 to 2026-03, zero-filled.
WITH months AS (
  SELECT strftime(d, '%Y-%m') AS month FROM range(DATE '2023-04-01', DATE '2026-04-01', INTERVAL 1 MONTH) r(d)
),
paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id),
s AS (SELECT user_id, strftime(session_date, '%Y-%m') AS month, COUNT(*) AS n, SUM(fee_amount) AS fees
      FROM session_logs GROUP BY ALL),
c AS (SELECT i.user_id, strftime(p.payment_date, '%Y-%m') AS month, SUM(p.amount) AS collected
      FROM payments p JOIN invoices i ON i.id = p.invoice_id GROUP BY ALL),
pe AS (SELECT i.user_id, strftime(i.issue_date, '%Y-%m') AS month, SUM(i.amount - COALESCE(pd.paid, 0)) AS pending
       FROM invoices i LEFT JOIN paid pd ON pd.invoice_id = i.id GROUP BY ALL)
SELECT t.id AS user_id, m.month,
       COALESCE(s.n, 0) AS session_count,
       CAST(COALESCE(s.fees, 0) AS DECIMAL(18,2)) AS billed_from_sessions,
       CAST(COALESCE(c.collected, 0) AS DECIMAL(18,2)) AS collected_from_payments,
       CAST(COALESCE(pe.pending, 0) AS DECIMAL(18,2)) AS pending_for_month
FROM tenants t CROSS JOIN months m
LEFT JOIN s ON s.user_id = t.id AND s.month = m.month
LEFT JOIN c ON c.user_id = t.id AND c.month = m.month
LEFT JOIN pe ON pe.user_id = t.id AND pe.month = m.month
