-- Payments of every tenant invoice, numbered newest first per invoice.
SELECT p.id AS payment_id, p.invoice_id, i.user_id, p.payment_date, p.amount, p.method, p.created_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.invoice_id ORDER BY p.payment_date DESC, p.created_at DESC, p.id) AS INTEGER) AS position
FROM payments p JOIN invoices i ON i.id = p.invoice_id
WHERE i.user_id IS NOT NULL AND i.user_id <> ''
