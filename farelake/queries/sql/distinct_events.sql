SELECT DISTINCT event_id, ts, user_id, event_type, value, props, strftime(ts, '%Y-%m-%d') AS date
FROM events
WHERE ts IS NOT NULL
