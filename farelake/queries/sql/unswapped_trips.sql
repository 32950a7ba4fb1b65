WITH located AS {{shared/silver_located}},
squares AS (
    SELECT floor(x) AS x, floor(y) AS y, count(*) AS points
    FROM (
        SELECT pickup_longitude AS x, pickup_latitude AS y FROM located WHERE has_pickup
        UNION ALL
        SELECT dropoff_longitude, dropoff_latitude FROM located WHERE has_dropoff
    )
    GROUP BY ALL
), area AS (
    SELECT own.x, own.y
    FROM squares own LEFT JOIN squares mirror ON own.x = mirror.y AND own.y = mirror.x
    WHERE own.points >= 10 AND own.points >= 10 * coalesce(mirror.points, 0)
), flagged AS (
    SELECT *,
           EXISTS (FROM area WHERE x = floor(pickup_latitude) AND y = floor(pickup_longitude))
               AND pickup_latitude <= 180 AND pickup_longitude <= 90 AS pickup_swapped,
           EXISTS (FROM area WHERE x = floor(dropoff_latitude) AND y = floor(dropoff_longitude))
               AND dropoff_latitude <= 180 AND dropoff_longitude <= 90 AS dropoff_swapped
    FROM located
)
SELECT key, fare_amount, pickup_datetime,
       if(pickup_swapped, pickup_latitude, pickup_longitude) AS pickup_longitude,
       if(pickup_swapped, pickup_longitude, pickup_latitude) AS pickup_latitude,
       if(dropoff_swapped, dropoff_latitude, dropoff_longitude) AS dropoff_longitude,
       if(dropoff_swapped, dropoff_longitude, dropoff_latitude) AS dropoff_latitude,
       passenger_count, date, pickup_swapped, dropoff_swapped
FROM flagged
