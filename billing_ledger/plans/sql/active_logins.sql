-- Logins still valid at 2026-04-15T00:00Z with the account's email.
SELECT l.id AS login_id, l.user_id, t.email, l.expires_at
FROM logins l JOIN tenants t ON t.id = l.user_id
WHERE l.expires_at >= TIMESTAMPTZ '2026-04-15 00:00:00+00'
