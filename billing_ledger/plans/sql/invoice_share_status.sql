-- Each tenant invoice with its share path, or '' without a link.
SELECT i.id AS invoice_id, i.user_id,
       CASE WHEN l.token IS NULL THEN '' ELSE '/share/' || l.token END AS share_path,
       l.created_at AS shared_at
FROM invoices i LEFT JOIN invoice_share_links l ON l.invoice_id = i.id
WHERE i.user_id IS NOT NULL AND i.user_id <> ''
