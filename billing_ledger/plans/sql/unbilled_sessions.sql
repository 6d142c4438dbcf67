-- March 2026 sessions on no invoice, numbered per tenant and client in billing order.
SELECT id AS session_id, user_id, client_id, session_type, session_date, fee_amount, created_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id, client_id ORDER BY session_date, created_at, id) AS INTEGER) AS position
FROM session_logs
WHERE invoice_id IS NULL AND user_id IS NOT NULL AND user_id <> '' AND strftime(session_date, '%Y-%m') = '2026-03'
