-- Monthly session invoices whose stored amount or quantity disagrees with their attached sessions.
WITH att AS (SELECT invoice_id, COUNT(*) AS n, SUM(fee_amount) AS fees FROM session_logs GROUP BY invoice_id)
SELECT i.id AS invoice_id, i.user_id, i.invoice_number, i.amount,
       CAST(COALESCE(a.fees, 0) AS DECIMAL(18,2)) AS session_fee_total, i.quantity,
       COALESCE(a.n, 0) AS session_count,
       CAST(i.amount - COALESCE(a.fees, 0) AS DECIMAL(18,2)) AS amount_gap
FROM invoices i LEFT JOIN att a ON a.invoice_id = i.id
WHERE i.invoice_kind = 'monthly_sessions' AND i.user_id IS NOT NULL AND i.user_id <> ''
  AND (i.amount <> COALESCE(a.fees, 0) OR i.quantity <> COALESCE(a.n, 0))
