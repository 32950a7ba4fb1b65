WITH judged AS (
    SELECT date, status,
           (key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
            dropoff_longitude, dropoff_latitude, passenger_count) AS trip,
           key IS NULL AND pickup_datetime IS NULL AND coalesce(fare_amount, pickup_longitude, pickup_latitude,
               dropoff_longitude, dropoff_latitude, passenger_count) IS NULL AS is_all_null
    FROM {{decoded_payloads}}
)
SELECT date,
       count(*) AS raw_rows,
       count(*) FILTER (status = 'empty') AS empty_rows,
       count(*) FILTER (status = 'malformed') AS malformed_rows,
       count(*) FILTER (status = 'mistyped') AS mistyped_rows,
       count(*) FILTER (status = 'ok' AND is_all_null) AS all_null_rows,
       count(*) FILTER (status = 'ok' AND NOT is_all_null)
           - count(DISTINCT trip) FILTER (status = 'ok' AND NOT is_all_null) AS repeat_rows,
       count(DISTINCT trip) FILTER (status = 'ok' AND NOT is_all_null) AS silver_rows
FROM judged
GROUP BY date
