-- All tenants oldest first, their count, and the earliest marked.
SELECT id AS user_id, email, created_at,
       CAST(ROW_NUMBER() OVER (ORDER BY created_at, id) AS INTEGER) AS position,
       COUNT(*) OVER () AS tenant_count,
       ROW_NUMBER() OVER (ORDER BY created_at, id) = 1 AS is_earliest
FROM tenants
