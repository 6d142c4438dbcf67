-- Per tenant client: sessions and invoices that depend on it; deletable when both are 0.
WITH x AS (
  SELECT c.id AS client_id, c.user_id,
         (SELECT COUNT(*) FROM session_logs s WHERE s.client_id = c.id AND s.user_id = c.user_id) AS session_count,
         (SELECT COUNT(*) FROM invoices i WHERE i.client_id = c.id AND i.user_id = c.user_id) AS invoice_count
  FROM practice_clients c WHERE c.user_id IS NOT NULL AND c.user_id <> ''
)
SELECT client_id, user_id, session_count, invoice_count, session_count = 0 AND invoice_count = 0 AS deletable FROM x
