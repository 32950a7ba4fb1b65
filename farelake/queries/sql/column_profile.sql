WITH numbers AS (
    SELECT date, field, number, (number + 0.0)::VARCHAR AS text
    FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM silver_trips)
    UNPIVOT INCLUDE NULLS (number FOR field IN (
        fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count
    ))
), stacked AS (
    FROM numbers
    UNION ALL
    SELECT date, 'key', NULL, key FROM silver_trips
    UNION ALL
    SELECT date, 'pickup_datetime', floor(epoch_us(pickup_datetime) / 1e6), epoch_us(pickup_datetime)::VARCHAR
    FROM silver_trips
)
SELECT date, field,
       count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (NOT isfinite(number)) AS non_finite_count,
       count(DISTINCT CASE WHEN isnan(number) THEN 'nan' ELSE text END) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM stacked
GROUP BY ALL
