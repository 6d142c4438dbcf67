-- Every ledger row owned by the large clinic tenant.
WITH t AS (SELECT id FROM tenants WHERE email = 'frontdesk@harborlight-collective.test'),
inv AS (SELECT id FROM invoices WHERE user_id IN (SELECT id FROM t))
SELECT 'tenants' AS table_name, id AS row_id FROM tenants WHERE id IN (SELECT id FROM t)
UNION ALL SELECT 'logins', id FROM logins WHERE user_id IN (SELECT id FROM t)
UNION ALL SELECT 'practice_clients', id FROM practice_clients WHERE user_id IN (SELECT id FROM t)
UNION ALL SELECT 'session_logs', id FROM session_logs WHERE user_id IN (SELECT id FROM t)
UNION ALL SELECT 'invoices', id FROM inv
UNION ALL SELECT 'payments', id FROM payments WHERE invoice_id IN (SELECT id FROM inv)
UNION ALL SELECT 'invoice_share_links', id FROM invoice_share_links WHERE invoice_id IN (SELECT id FROM inv)
