WITH usual AS (
    SELECT from_x, from_y, to_x, to_y, list(paid ORDER BY paid)[(count(*) + 1) // 2] AS usual_fare
    FROM {{shared/silver_located}}
    WHERE paid IS NOT NULL AND km IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT partition_id, msg_offset, fare_amount, usual_fare, coalesce(fare_amount > 2 * usual_fare, false) AS is_alert
FROM {{shared/topic_located}} LEFT JOIN usual USING (from_x, from_y, to_x, to_y)
WHERE paid IS NOT NULL AND km IS NOT NULL
