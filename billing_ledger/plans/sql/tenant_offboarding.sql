-- Rows deleted or detached when the calmspace.test tenants are removed with their dependants.
WITH gone_t AS (SELECT id FROM tenants WHERE lower(email) LIKE '%@calmspace.test'),
gone_c AS (SELECT id FROM practice_clients WHERE user_id IN (SELECT id FROM gone_t)),
gone_i AS (SELECT id FROM invoices WHERE user_id IN (SELECT id FROM gone_t) OR client_id IN (SELECT id FROM gone_c)),
gone_s AS (SELECT id FROM session_logs WHERE user_id IN (SELECT id FROM gone_t) OR client_id IN (SELECT id FROM gone_c))
SELECT 'tenants' AS table_name, id AS row_id, 'deleted' AS effect FROM gone_t
UNION ALL SELECT 'logins', id, 'deleted' FROM logins WHERE user_id IN (SELECT id FROM gone_t)
UNION ALL SELECT 'practice_clients', id, 'deleted' FROM gone_c
UNION ALL SELECT 'invoices', id, 'deleted' FROM gone_i
UNION ALL SELECT 'session_logs', id, 'deleted' FROM gone_s
UNION ALL SELECT 'payments', id, 'deleted' FROM payments WHERE invoice_id IN (SELECT id FROM gone_i)
UNION ALL SELECT 'invoice_share_links', id, 'deleted' FROM invoice_share_links WHERE invoice_id IN (SELECT id FROM gone_i)
UNION ALL SELECT 'session_logs', id, 'invoice_id_nulled' FROM session_logs
  WHERE invoice_id IN (SELECT id FROM gone_i) AND id NOT IN (SELECT id FROM gone_s)
