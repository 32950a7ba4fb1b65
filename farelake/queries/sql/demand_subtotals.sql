SELECT grouping(weekday, hour, passenger_count)::INTEGER AS rolled_up, weekday, hour, passenger_count,
       count(*) AS trips, coalesce(sum(paid), 0) AS revenue, avg(paid) AS avg_fare
FROM (SELECT *, isodow(pickup_datetime)::INTEGER AS weekday FROM {{shared/silver_located}})
WHERE pickup_datetime IS NOT NULL
GROUP BY CUBE (weekday, hour, passenger_count)
HAVING count(*) > 0
