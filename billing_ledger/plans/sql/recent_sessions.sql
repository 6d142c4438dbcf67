-- The twelve latest sessions of each tenant with client name and code.
WITH r AS (
  SELECT s.user_id, s.id AS session_id, c.name AS client_name, c.code AS client_code, s.session_type,
         s.session_date, s.fee_amount, s.invoice_id IS NOT NULL AS invoiced,
         ROW_NUMBER() OVER (PARTITION BY s.user_id ORDER BY s.session_date DESC, s.created_at DESC, s.id) AS position
  FROM session_logs s JOIN practice_clients c ON c.id = s.client_id
  WHERE s.user_id IS NOT NULL AND s.user_id <> ''
)
SELECT user_id, CAST(position AS INTEGER) AS position, session_id, client_name, client_code, session_type,
       session_date, fee_amount, invoiced
FROM r WHERE position <= 12
