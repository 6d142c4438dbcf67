-- For invoice-desk requests at their first arrival: does the target exist for the requesting tenant?
WITH firsts AS (
  SELECT * FROM invoice_requests
  WHERE action IN ('pay', 'share', 'void', 'unpay')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY seq) = 1
)
SELECT r.request_id, r.action,
       CASE WHEN r.action IN ('pay', 'share') THEN r.invoice_id ELSE r.id END AS target_id,
       CASE WHEN r.action = 'unpay' THEN EXISTS (
              SELECT 1 FROM payments p JOIN invoices i ON i.id = p.invoice_id
              WHERE p.id = r.id AND i.user_id = r.user_id)
            ELSE EXISTS (
              SELECT 1 FROM invoices i
              WHERE i.id = CASE WHEN r.action IN ('pay', 'share') THEN r.invoice_id ELSE r.id END
                AND i.user_id = r.user_id)
       END AS found
FROM firsts r
