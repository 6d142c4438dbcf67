-- Owners filled for clients, invoices and sessions without one.
WITH earliest AS (SELECT id FROM tenants ORDER BY created_at, id LIMIT 1),
fallback AS (SELECT COALESCE((SELECT id FROM earliest), '') AS uid),
clients AS (
  SELECT id, CASE WHEN user_id IS NULL OR user_id = '' THEN (SELECT uid FROM fallback) ELSE user_id END AS user_id,
         user_id IS NULL OR user_id = '' AS filled
  FROM practice_clients
)
SELECT 'practice_clients' AS table_name, id AS row_id, user_id, 'earliest_tenant' AS source FROM clients WHERE filled
UNION ALL
SELECT 'invoices', i.id,
       CASE WHEN c.user_id IS NOT NULL AND c.user_id <> '' THEN c.user_id ELSE (SELECT uid FROM fallback) END,
       CASE WHEN c.user_id IS NOT NULL AND c.user_id <> '' THEN 'client' ELSE 'earliest_tenant' END
FROM invoices i LEFT JOIN clients c ON c.id = i.client_id
WHERE i.user_id IS NULL OR i.user_id = ''
UNION ALL
SELECT 'session_logs', s.id,
       CASE WHEN c.user_id IS NOT NULL AND c.user_id <> '' THEN c.user_id ELSE (SELECT uid FROM fallback) END,
       CASE WHEN c.user_id IS NOT NULL AND c.user_id <> '' THEN 'client' ELSE 'earliest_tenant' END
FROM session_logs s LEFT JOIN clients c ON c.id = s.client_id
WHERE s.user_id IS NULL OR s.user_id = ''
