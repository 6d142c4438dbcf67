-- Each tenant's clients newest first, with their fees, what they owe in all and how many invoices they have.
WITH paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id),
owed AS (
  SELECT i.client_id, i.user_id, SUM(i.amount - COALESCE(p.paid, 0)) AS outstanding, COUNT(*) AS invoices
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
  GROUP BY i.client_id, i.user_id
)
SELECT c.user_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY c.user_id ORDER BY c.created_at DESC NULLS LAST, c.id) AS INTEGER) AS position,
       c.id AS client_id, c.name, c.code, c.client_type, c.default_therapy_fee, c.default_supervision_fee,
       CAST(COALESCE(o.outstanding, 0) AS DECIMAL(18,2)) AS outstanding,
       COALESCE(o.invoices, 0) AS invoice_count
FROM practice_clients c
LEFT JOIN owed o ON o.client_id = c.id AND o.user_id = c.user_id
WHERE c.user_id IS NOT NULL AND c.user_id <> ''
