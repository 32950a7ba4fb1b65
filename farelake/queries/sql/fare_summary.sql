SELECT pickup_day,
       count(*) AS trips,
       count(*) FILTER (isfinite(fare_amount) AND fare_amount > 0) AS paid_trips,
       coalesce(sum(fare_amount) FILTER (isfinite(fare_amount) AND fare_amount > 0), 0) AS revenue,
       avg(fare_amount) FILTER (isfinite(fare_amount) AND fare_amount > 0) AS avg_fare,
       coalesce(sum(passenger_count) FILTER (passenger_count > 0), 0)::BIGINT AS passengers
FROM {{trips_by_pickup_day}}
GROUP BY pickup_day
