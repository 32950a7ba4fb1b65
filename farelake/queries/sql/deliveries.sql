WITH sent AS (
    WITH payloads AS (SELECT element::VARCHAR AS value, batch_id, pos, received_at FROM {{shared/accepted}})
    SELECT batch_id, pos, received_at,
           (key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
            dropoff_longitude, dropoff_latitude, passenger_count) AS trip
    FROM {{shared/decoded}}
), seen AS (
    SELECT msg_time,
           (key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
            dropoff_longitude, dropoff_latitude, passenger_count) AS trip
    FROM {{shared/topic_trips}}
)
SELECT batch_id, pos, count(msg_time) AS matches, min(msg_time) AS delivered_at
FROM sent LEFT JOIN seen
    ON sent.trip IS NOT DISTINCT FROM seen.trip AND msg_time BETWEEN received_at AND received_at + INTERVAL 10 MINUTES
GROUP BY batch_id, pos
