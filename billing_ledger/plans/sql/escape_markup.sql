-- Session notes escaped for HTML.
SELECT id AS session_id,
       replace(replace(replace(replace(replace(notes, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS notes_html
FROM session_logs
