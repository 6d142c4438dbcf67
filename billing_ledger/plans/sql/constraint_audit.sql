-- Rows breaking the ledger's key, uniqueness, not-null and foreign-key rules.
WITH v AS (
  SELECT 'tenants' AS table_name, 'primary_key' AS rule, 'id' AS "column", id AS row_id FROM tenants WHERE id IS NULL OR id IN (SELECT id FROM tenants GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'logins', 'primary_key', 'id', id FROM logins WHERE id IS NULL OR id IN (SELECT id FROM logins GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'practice_clients', 'primary_key', 'id', id FROM practice_clients WHERE id IS NULL OR id IN (SELECT id FROM practice_clients GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'session_logs', 'primary_key', 'id', id FROM session_logs WHERE id IS NULL OR id IN (SELECT id FROM session_logs GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'invoices', 'primary_key', 'id', id FROM invoices WHERE id IS NULL OR id IN (SELECT id FROM invoices GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'payments', 'primary_key', 'id', id FROM payments WHERE id IS NULL OR id IN (SELECT id FROM payments GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'invoice_share_links', 'primary_key', 'id', id FROM invoice_share_links WHERE id IS NULL OR id IN (SELECT id FROM invoice_share_links GROUP BY id HAVING COUNT(*) > 1)
  -- not null, every column except the nullable ones
  UNION ALL SELECT 'tenants', 'not_null', c, id FROM (UNPIVOT (SELECT id, id IS NULL AS "id", email IS NULL AS email, display_name IS NULL AS display_name, created_at IS NULL AS created_at FROM tenants) ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'tenants', 'not_null', 'id', id FROM tenants WHERE id IS NULL
  UNION ALL SELECT 'logins', 'not_null', c, id FROM (UNPIVOT (SELECT id, user_id IS NULL AS user_id, expires_at IS NULL AS expires_at, created_at IS NULL AS created_at FROM logins) ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'logins', 'not_null', 'id', id FROM logins WHERE id IS NULL
  UNION ALL SELECT 'practice_clients', 'not_null', c, id FROM (UNPIVOT (SELECT id, name IS NULL AS name, code IS NULL AS code, client_type IS NULL AS client_type, default_therapy_fee IS NULL AS default_therapy_fee, default_supervision_fee IS NULL AS default_supervision_fee, address IS NULL AS address, city IS NULL AS city, state IS NULL AS state, pincode IS NULL AS pincode, gstin IS NULL AS gstin, pan IS NULL AS pan, next_invoice_sequence IS NULL AS next_invoice_sequence, created_at IS NULL AS created_at FROM practice_clients) ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'practice_clients', 'not_null', 'id', id FROM practice_clients WHERE id IS NULL
  UNION ALL SELECT 'session_logs', 'not_null', c, id FROM (UNPIVOT (SELECT id, client_id IS NULL AS client_id, session_type IS NULL AS session_type, session_date IS NULL AS session_date, duration_minutes IS NULL AS duration_minutes, fee_amount IS NULL AS fee_amount, notes IS NULL AS notes, created_at IS NULL AS created_at FROM session_logs) ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'session_logs', 'not_null', 'id', id FROM session_logs WHERE id IS NULL
  UNION ALL SELECT 'invoices', 'not_null', c, id FROM (UNPIVOT (SELECT id, client_id IS NULL AS client_id, invoice_number IS NULL AS invoice_number, invoice_kind IS NULL AS invoice_kind, billing_month IS NULL AS billing_month, issue_date IS NULL AS issue_date, due_date IS NULL AS due_date, amount IS NULL AS amount, description IS NULL AS description, item_name IS NULL AS item_name, hsn_sac IS NULL AS hsn_sac, quantity IS NULL AS quantity, rate IS NULL AS rate, gst_rate IS NULL AS gst_rate, country_of_supply IS NULL AS country_of_supply, place_of_supply IS NULL AS place_of_supply, supply_type IS NULL AS supply_type, created_at IS NULL AS created_at FROM invoices) ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'invoices', 'not_null', 'id', id FROM invoices WHERE id IS NULL
  UNION ALL SELECT 'payments', 'not_null', c, id FROM (UNPIVOT (SELECT id, invoice_id IS NULL AS invoice_id, amount IS NULL AS amount, payment_date IS NULL AS payment_date, method IS NULL AS method, created_at IS NULL AS created_at FROM payments) ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'payments', 'not_null', 'id', id FROM payments WHERE id IS NULL
  UNION ALL SELECT 'invoice_share_links', 'not_null', c, id FROM (UNPIVOT (SELECT id, invoice_id IS NULL AS invoice_id, token IS NULL AS token, created_at IS NULL AS created_at FROM invoice_share_links) ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'invoice_share_links', 'not_null', 'id', id FROM invoice_share_links WHERE id IS NULL
  -- uniqueness
  UNION ALL SELECT 'tenants', 'unique', 'email', id FROM tenants WHERE email IN (SELECT email FROM tenants WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
  UNION ALL SELECT 'practice_clients', 'unique', 'user_id,code', c.id FROM practice_clients c JOIN (SELECT user_id, code FROM practice_clients WHERE user_id IS NOT NULL AND code IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) d ON d.user_id = c.user_id AND d.code = c.code
  UNION ALL SELECT 'invoices', 'unique', 'user_id,invoice_number', i.id FROM invoices i JOIN (SELECT user_id, invoice_number FROM invoices WHERE user_id IS NOT NULL AND invoice_number IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) d ON d.user_id = i.user_id AND d.invoice_number = i.invoice_number
  UNION ALL SELECT 'invoice_share_links', 'unique', 'invoice_id', id FROM invoice_share_links WHERE invoice_id IN (SELECT invoice_id FROM invoice_share_links GROUP BY invoice_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'invoice_share_links', 'unique', 'token', id FROM invoice_share_links WHERE token IN (SELECT token FROM invoice_share_links GROUP BY token HAVING COUNT(*) > 1)
  -- foreign keys: a non-null reference with no parent ('' matches nothing)
  UNION ALL SELECT 'logins', 'foreign_key', 'user_id', id FROM logins WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM tenants WHERE id IS NOT NULL)
  UNION ALL SELECT 'practice_clients', 'foreign_key', 'user_id', id FROM practice_clients WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM tenants WHERE id IS NOT NULL)
  UNION ALL SELECT 'invoices', 'foreign_key', 'user_id', id FROM invoices WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM tenants WHERE id IS NOT NULL)
  UNION ALL SELECT 'session_logs', 'foreign_key', 'user_id', id FROM session_logs WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM tenants WHERE id IS NOT NULL)
  UNION ALL SELECT 'invoices', 'foreign_key', 'client_id', id FROM invoices WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM practice_clients WHERE id IS NOT NULL)
  UNION ALL SELECT 'session_logs', 'foreign_key', 'client_id', id FROM session_logs WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM practice_clients WHERE id IS NOT NULL)
  UNION ALL SELECT 'payments', 'foreign_key', 'invoice_id', id FROM payments WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
  UNION ALL SELECT 'invoice_share_links', 'foreign_key', 'invoice_id', id FROM invoice_share_links WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
  UNION ALL SELECT 'session_logs', 'foreign_key', 'invoice_id', id FROM session_logs WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
)
SELECT DISTINCT table_name, rule, "column", row_id FROM v
