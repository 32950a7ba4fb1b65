WITH payloads AS (SELECT element::VARCHAR AS value, strftime(received_at, '%Y-%m-%d') AS date FROM {{shared/accepted}})
SELECT DISTINCT * EXCLUDE (status) FROM {{shared/decoded}}
