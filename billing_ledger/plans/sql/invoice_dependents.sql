-- Per tenant invoice: payments and sessions that depend on it; deletable without payments.
SELECT i.id AS invoice_id, i.user_id,
       (SELECT COUNT(*) FROM payments p WHERE p.invoice_id = i.id) AS payment_count,
       (SELECT COUNT(*) FROM session_logs s WHERE s.invoice_id = i.id AND s.user_id = i.user_id) AS session_count,
       (SELECT COUNT(*) FROM payments p WHERE p.invoice_id = i.id) = 0 AS deletable
FROM invoices i
WHERE i.user_id IS NOT NULL AND i.user_id <> ''
