-- client_month_report measures for every tenant client and every month with a session, invoice or payment.
WITH cl AS (SELECT id, user_id FROM practice_clients WHERE user_id IS NOT NULL AND user_id <> ''),
paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id),
s AS (SELECT client_id, user_id, strftime(session_date, '%Y-%m') AS month, COUNT(*) AS n FROM session_logs GROUP BY ALL),
iv AS (SELECT i.client_id, i.user_id, strftime(i.issue_date, '%Y-%m') AS month, SUM(i.amount) AS invoiced,
              SUM(i.amount - COALESCE(pd.paid, 0)) AS pending
       FROM invoices i LEFT JOIN paid pd ON pd.invoice_id = i.id GROUP BY ALL),
co AS (SELECT i.client_id, i.user_id, strftime(p.payment_date, '%Y-%m') AS month, SUM(p.amount) AS collected
       FROM payments p JOIN invoices i ON i.id = p.invoice_id GROUP BY ALL),
keys AS (SELECT client_id, user_id, month FROM s UNION SELECT client_id, user_id, month FROM iv
         UNION SELECT client_id, user_id, month FROM co),
cnt AS (SELECT client_id, user_id, COUNT(*) AS n FROM invoices GROUP BY ALL)
SELECT k.client_id, k.month, k.user_id,
       COALESCE(s.n, 0) AS session_count,
       COALESCE(cnt.n, 0) AS invoice_count,
       CAST(COALESCE(iv.invoiced, 0) AS DECIMAL(18,2)) AS invoiced_total,
       CAST(COALESCE(co.collected, 0) AS DECIMAL(18,2)) AS collected_total,
       CAST(COALESCE(iv.pending, 0) AS DECIMAL(18,2)) AS pending_total
FROM keys k
JOIN cl ON cl.id = k.client_id AND cl.user_id = k.user_id
LEFT JOIN s ON s.client_id = k.client_id AND s.user_id = k.user_id AND s.month = k.month
LEFT JOIN iv ON iv.client_id = k.client_id AND iv.user_id = k.user_id AND iv.month = k.month
LEFT JOIN co ON co.client_id = k.client_id AND co.user_id = k.user_id AND co.month = k.month
LEFT JOIN cnt ON cnt.client_id = k.client_id AND cnt.user_id = k.user_id
