-- Per tenant and month of first session: clients that came again, and their fees, month by month.
WITH s AS (SELECT user_id, client_id, date_trunc('month', session_date) AS m, fee_amount
           FROM session_logs WHERE user_id IS NOT NULL AND user_id <> ''),
firsts AS (SELECT user_id, client_id, MIN(m) AS first FROM s GROUP BY ALL),
sizes AS (SELECT user_id, first, COUNT(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT s.user_id, strftime(f.first, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.first, s.m) AS INTEGER) AS months_since,
       z.cohort_size, COUNT(DISTINCT s.client_id) AS active_clients, CAST(SUM(s.fee_amount) AS DECIMAL(18,2)) AS fee_total
FROM s JOIN firsts f ON f.user_id = s.user_id AND f.client_id = s.client_id JOIN sizes z ON z.user_id = f.user_id AND z.first = f.first
GROUP BY s.user_id, f.first, s.m, z.cohort_size
