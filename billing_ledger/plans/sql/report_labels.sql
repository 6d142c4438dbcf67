-- Display labels of each session row.
SELECT id AS session_id,
       upper(substr(session_type, 1, 1)) || substr(session_type, 2) AS type_label,
       CAST(duration_minutes AS VARCHAR) || ' min' AS duration_label,
       CASE WHEN invoice_id IS NOT NULL THEN 'Invoiced' ELSE 'Open' END AS state_label,
       CASE WHEN invoice_id IS NOT NULL THEN 'Locked' END AS lock_label,
       CASE WHEN notes = '' THEN 'No notes' ELSE notes END AS notes_label
FROM session_logs
