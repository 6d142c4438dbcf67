-- Per tenant and session month: sessions on no invoice, their fees, clients, earliest date and last logging.
SELECT user_id, strftime(session_date, '%Y-%m') AS month, COUNT(*) AS session_count,
       CAST(SUM(fee_amount) AS DECIMAL(18,2)) AS fee_total, COUNT(DISTINCT client_id) AS client_count,
       MIN(session_date) AS earliest_session_date, MAX(created_at) AS last_logged_at
FROM session_logs
WHERE invoice_id IS NULL AND user_id IS NOT NULL AND user_id <> ''
GROUP BY ALL
