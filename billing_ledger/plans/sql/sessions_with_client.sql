-- Every session whose client id matches a client, with the client's name and code.
SELECT s.id AS session_id, s.user_id, s.client_id, c.name AS client_name, c.code AS client_code,
       s.session_date, s.fee_amount, s.invoice_id
FROM session_logs s JOIN practice_clients c ON c.id = s.client_id
