WITH payloads AS (SELECT value, msg_time, value_bytes, key IS NULL AS is_keyless FROM {{shared/messages}})
SELECT time_bucket(INTERVAL 15 MINUTES, msg_time) - steps * INTERVAL 15 MINUTES AS window_start,
       count(*) AS messages,
       coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes,
       count(*) FILTER (is_keyless) AS keyless,
       count(*) FILTER (key IS NULL AND pickup_datetime IS NULL AND coalesce(fare_amount, pickup_longitude,
           pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count) IS NULL) AS unreadable,
       unreadable / messages AS unreadable_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps FROM {{shared/decoded}})
GROUP BY 1
