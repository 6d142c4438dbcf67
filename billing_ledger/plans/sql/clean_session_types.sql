-- Session types of create and edit requests mapped to the two types, one row per distinct seq.
SELECT DISTINCT ON (seq) seq, request_id, session_type,
       CASE WHEN lower(regexp_replace(COALESCE(session_type, ''), '^[\t\n\x0B\f\r \p{Z}\x{FEFF}]+|[\t\n\x0B\f\r \p{Z}\x{FEFF}]+$', '', 'g')) = 'supervision'
            THEN 'supervision' ELSE 'therapy' END AS session_type_clean
FROM session_requests WHERE action IN ('create', 'edit')
