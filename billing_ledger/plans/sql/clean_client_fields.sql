-- Cleaned text fields of client-creation requests, one row per distinct seq.
WITH t AS (
  SELECT DISTINCT ON (seq) * FROM client_requests WHERE action = 'create'
)
SELECT seq, request_id,
       regexp_replace(COALESCE(name, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g') AS name,
       regexp_replace(upper(COALESCE(code, '')), '[^A-Z0-9]', '', 'g') AS code,
       regexp_replace(COALESCE(address, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g') AS address,
       regexp_replace(COALESCE(city, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g') AS city,
       regexp_replace(COALESCE(state, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g') AS state,
       regexp_replace(COALESCE(pincode, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g') AS pincode,
       upper(regexp_replace(COALESCE(gstin, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g')) AS gstin,
       upper(regexp_replace(COALESCE(pan, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g')) AS pan
FROM t
