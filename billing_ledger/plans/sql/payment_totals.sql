-- Amount paid, payment rows and last payment date per invoice id referenced by payments.
SELECT invoice_id,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS paid_amount,
       COUNT(*) AS payment_count,
       MAX(payment_date) AS last_payment_date
FROM payments
GROUP BY invoice_id
