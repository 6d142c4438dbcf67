-- Billing months of bill requests trimmed to 'YYYY-MM' or '', and the month to report (default 2026-04).
WITH t AS (
  SELECT DISTINCT ON (seq) seq, billing_month,
         regexp_replace(COALESCE(billing_month, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g') AS trimmed
  FROM invoice_requests WHERE action = 'bill'
)
SELECT seq, billing_month,
       CASE WHEN regexp_full_match(trimmed, '[0-9]{4}-[0-9]{2}') THEN trimmed ELSE '' END AS month_clean,
       CASE WHEN regexp_full_match(trimmed, '[0-9]{4}-[0-9]{2}') THEN trimmed ELSE '2026-04' END AS month_effective
FROM t
