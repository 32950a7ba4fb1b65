WITH keyed AS (
    SELECT *, (key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
               dropoff_longitude, dropoff_latitude, passenger_count) AS trip
    FROM {{shared/topic_trips}}
    WHERE key IS NOT NULL
), compared AS (
    SELECT *, trip IS DISTINCT FROM lag(trip) OVER (PARTITION BY key ORDER BY msg_time, partition_id, msg_offset)
        AS differs
    FROM keyed
), numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY key ORDER BY msg_time, partition_id, msg_offset) AS version
    FROM compared
), versions AS (
    SELECT * EXCLUDE (partition_id, msg_offset, msg_time, date, trip, differs),
           count(*) AS messages, min(msg_time) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY key ORDER BY version) AS valid_to FROM versions
