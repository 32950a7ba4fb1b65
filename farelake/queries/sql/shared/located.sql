-- A relation named trips, with the cell of each usable point and the distance between two such points.
WITH checked AS (
    SELECT *,
           coalesce(abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90
                    AND NOT (pickup_longitude = 0 AND pickup_latitude = 0), false) AS has_pickup,
           coalesce(abs(dropoff_longitude) <= 180 AND abs(dropoff_latitude) <= 90
                    AND NOT (dropoff_longitude = 0 AND dropoff_latitude = 0), false) AS has_dropoff
    FROM trips
)
SELECT *,
       CASE WHEN isfinite(fare_amount) AND fare_amount > 0 THEN fare_amount END AS paid,
       hour(pickup_datetime)::INTEGER AS hour,
       CASE WHEN has_pickup THEN floor(pickup_longitude * 100)::INTEGER END AS from_x,
       CASE WHEN has_pickup THEN floor(pickup_latitude * 100)::INTEGER END AS from_y,
       CASE WHEN has_dropoff THEN floor(dropoff_longitude * 100)::INTEGER END AS to_x,
       CASE WHEN has_dropoff THEN floor(dropoff_latitude * 100)::INTEGER END AS to_y,
       CASE WHEN has_pickup AND has_dropoff THEN 2 * 6371 * asin(least(1, sqrt(
           sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
             * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2
       ))) END AS km
FROM checked
