-- Sessions logged after a monthly invoice for their client and month already existed.
SELECT s.id AS session_id, s.user_id, s.client_id, s.session_date, s.created_at, s.invoice_id,
       CAST(date_diff('day', s.session_date, CAST(timezone('UTC', s.created_at) AS DATE)) AS INTEGER) AS lag_days,
       MIN(i.created_at) AS first_billed_at
FROM session_logs s
JOIN invoices i ON i.invoice_kind = 'monthly_sessions' AND i.client_id = s.client_id AND i.user_id = s.user_id
  AND i.billing_month = strftime(s.session_date, '%Y-%m') AND i.created_at < s.created_at
WHERE s.user_id IS NOT NULL AND s.user_id <> ''
GROUP BY s.id, s.user_id, s.client_id, s.session_date, s.created_at, s.invoice_id
