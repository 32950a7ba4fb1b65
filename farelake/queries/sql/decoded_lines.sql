WITH payloads AS (SELECT json_line AS value, date, json_line FROM flat_lines)
SELECT * EXCLUDE (json_line, status), CASE WHEN status <> 'ok' THEN json_line END AS corrupt_line
FROM {{shared/decoded}}
WHERE status <> 'empty'
