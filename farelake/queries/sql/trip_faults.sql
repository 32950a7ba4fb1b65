SELECT * EXCLUDE (has_pickup, has_dropoff, paid, hour, from_x, from_y, to_x, to_y, km),
       km AS distance_km,
       CASE
           WHEN pickup_datetime IS NULL THEN 'no_time'
           WHEN paid IS NULL THEN 'bad_fare'
           WHEN NOT has_pickup THEN 'bad_pickup'
           WHEN NOT has_dropoff THEN 'bad_dropoff'
           WHEN passenger_count IS NULL OR passenger_count < 1 THEN 'bad_passengers'
       END AS fault
FROM {{shared/silver_located}}
