-- Each tenant's books at the end of every month from 2023-04 to 2026-03, month by month.
WITH closes AS (
  SELECT CAST(m AS DATE) AS first_day, last_day(CAST(m AS DATE)) AS close
  FROM generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) s(m)
),
issued AS (SELECT c.close, i.user_id, SUM(i.amount) AS v, SUM(i.amount) FILTER (WHERE i.issue_date >= c.first_day) AS new
           FROM closes c JOIN invoices i ON i.issue_date <= c.close GROUP BY ALL),
paid AS (SELECT c.close, i.user_id, SUM(p.amount) AS v, SUM(p.amount) FILTER (WHERE p.payment_date >= c.first_day) AS new
         FROM closes c JOIN payments p ON p.payment_date <= c.close JOIN invoices i ON i.id = p.invoice_id GROUP BY ALL),
late AS (SELECT c.close, i.id, i.user_id, i.amount, i.amount - COALESCE(SUM(p.amount), 0) AS owed
         FROM closes c JOIN invoices i ON i.issue_date <= c.close AND i.due_date < c.close
         LEFT JOIN payments p ON p.invoice_id = i.id AND p.payment_date <= c.close GROUP BY c.close, i.id, i.user_id, i.amount),
overdue AS (SELECT close, user_id, SUM(owed) AS v FROM late WHERE owed > 0.001 GROUP BY ALL),
open AS (SELECT c.close, s.user_id, SUM(s.fee_amount) AS v
         FROM closes c JOIN session_logs s ON s.session_date <= c.close LEFT JOIN invoices i ON i.id = s.invoice_id
         WHERE s.invoice_id IS NULL OR i.issue_date > c.close GROUP BY ALL),
books AS (
  SELECT t.id AS user_id, c.close, COALESCE(i.v, 0) - COALESCE(p.v, 0) AS closing, COALESCE(i.new, 0) AS invoiced,
         COALESCE(p.new, 0) AS collected, COALESCE(o.v, 0) AS overdue, COALESCE(u.v, 0) AS unbilled
  FROM tenants t CROSS JOIN closes c
  LEFT JOIN issued i ON i.user_id = t.id AND i.close = c.close LEFT JOIN paid p ON p.user_id = t.id AND p.close = c.close
  LEFT JOIN overdue o ON o.user_id = t.id AND o.close = c.close LEFT JOIN open u ON u.user_id = t.id AND u.close = c.close
)
SELECT user_id, strftime(close, '%Y-%m') AS month,
       CAST(closing - invoiced + collected AS DECIMAL(18,2)) AS opening_balance,
       CAST(invoiced AS DECIMAL(18,2)) AS invoiced_total, CAST(collected AS DECIMAL(18,2)) AS collected_total,
       CAST(closing AS DECIMAL(18,2)) AS closing_balance, CAST(overdue AS DECIMAL(18,2)) AS overdue_balance,
       CAST(unbilled AS DECIMAL(18,2)) AS unbilled_total
FROM books
