-- Requests seen in more than one row of their table.
WITH c AS (
  SELECT 'client_requests' AS table_name, request_id, seq,
         md5(CAST(ROW(user_id, action, id, name, code, client_type, default_therapy_fee, default_supervision_fee,
                      address, city, state, pincode, gstin, pan) AS VARCHAR)) AS f FROM client_requests
  UNION ALL
  SELECT 'session_requests', request_id, seq,
         md5(CAST(ROW(user_id, action, id, client_id, session_type, session_date, duration_minutes, fee_amount, notes) AS VARCHAR)) FROM session_requests
  UNION ALL
  SELECT 'invoice_requests', request_id, seq,
         md5(CAST(ROW(user_id, action, id, client_id, billing_month, issue_date, due_date, description, invoice_id,
                      amount, payment_date, method, token) AS VARCHAR)) FROM invoice_requests
  UNION ALL
  SELECT 'account_requests', request_id, seq,
         md5(CAST(ROW(action, user_id, email, sub, email_verified, name, login_id) AS VARCHAR)) FROM account_requests
)
SELECT table_name, request_id, COUNT(*) AS copies, COUNT(DISTINCT seq) AS arrivals, MIN(seq) AS first_seq,
       MAX(seq) AS last_seq, COUNT(DISTINCT f) > 1 AS fields_differ
FROM c GROUP BY table_name, request_id HAVING COUNT(*) > 1
