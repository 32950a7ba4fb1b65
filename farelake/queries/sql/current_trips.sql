WITH versions AS (
    SELECT *, true AS is_held FROM {{shared/silver}}
    UNION ALL
    SELECT *, false FROM {{distinct_raw_trips}}
)
SELECT * EXCLUDE (is_held),
       CASE WHEN is_held THEN 'kept' WHEN bool_or(is_held) OVER (PARTITION BY key) THEN 'updated' ELSE 'inserted' END
           AS change
FROM versions
WHERE key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY key
    ORDER BY date DESC, fare_amount DESC NULLS LAST, pickup_datetime DESC NULLS LAST,
             pickup_longitude DESC NULLS LAST, pickup_latitude DESC NULLS LAST,
             dropoff_longitude DESC NULLS LAST, dropoff_latitude DESC NULLS LAST,
             passenger_count DESC NULLS LAST, is_held DESC
) = 1
