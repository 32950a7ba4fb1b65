WITH gold AS (SELECT * REPLACE (make_timestamp(epoch_us(pickup_datetime)) AS pickup_datetime) FROM gold_trips),
silver AS {{shared/silver}},
leftovers AS (
    SELECT *, false AS is_new FROM (FROM gold EXCEPT ALL FROM silver)
    UNION ALL
    SELECT *, true FROM (FROM silver EXCEPT ALL FROM gold)
), singles AS (
    FROM leftovers QUALIFY count(*) OVER (PARTITION BY date, key, is_new) = 1
), updates AS (
    SELECT date, key, concat_ws(',',
        if(a.fare_amount IS DISTINCT FROM b.fare_amount, 'fare_amount', NULL),
        if(a.pickup_datetime IS DISTINCT FROM b.pickup_datetime, 'pickup_datetime', NULL),
        if(a.pickup_longitude IS DISTINCT FROM b.pickup_longitude, 'pickup_longitude', NULL),
        if(a.pickup_latitude IS DISTINCT FROM b.pickup_latitude, 'pickup_latitude', NULL),
        if(a.dropoff_longitude IS DISTINCT FROM b.dropoff_longitude, 'dropoff_longitude', NULL),
        if(a.dropoff_latitude IS DISTINCT FROM b.dropoff_latitude, 'dropoff_latitude', NULL),
        if(a.passenger_count IS DISTINCT FROM b.passenger_count, 'passenger_count', NULL)
    ) AS changed_fields
    FROM singles a JOIN singles b USING (date, key)
    WHERE b.is_new AND NOT a.is_new
)
SELECT leftovers.* EXCLUDE (is_new),
       if(changed_fields IS NULL, if(is_new, 'insert', 'delete'), if(is_new, 'update_after', 'update_before')) AS change,
       changed_fields
FROM leftovers LEFT JOIN updates USING (date, key)
