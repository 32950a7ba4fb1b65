WITH instants AS (
    SELECT key, msg_time, count(*) AS messages,
           msg_time > lag(msg_time) OVER (PARTITION BY key ORDER BY msg_time) + INTERVAL 5 MINUTES AS opens
    FROM {{shared/messages}}
    WHERE key IS NOT NULL
    GROUP BY key, msg_time
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY key ORDER BY msg_time) AS burst FROM instants
)
SELECT key, min(msg_time) AS first_time, max(msg_time) AS last_time, sum(messages)::BIGINT AS messages
FROM numbered
GROUP BY key, burst
HAVING sum(messages) > 1
