-- Session dates in input and display form.
SELECT id AS session_id, strftime(session_date, '%Y-%m-%d') AS date_iso, strftime(session_date, '%d %b %Y') AS date_display
FROM session_logs
