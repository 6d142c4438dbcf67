-- Per tenant and payment month: payments on the tenant's invoices, total, and days from issue to payment.
SELECT i.user_id, strftime(p.payment_date, '%Y-%m') AS month, COUNT(*) AS payment_count,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS collected,
       ROUND(AVG(date_diff('day', i.issue_date, p.payment_date)), 2) AS avg_days_to_pay,
       CAST(MAX(date_diff('day', i.issue_date, p.payment_date)) AS INTEGER) AS max_days_to_pay
FROM payments p JOIN invoices i ON i.id = p.invoice_id
WHERE i.user_id IS NOT NULL AND i.user_id <> ''
GROUP BY ALL
