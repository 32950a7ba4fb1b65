SELECT date,
       count(*) AS trips,
       count(*) FILTER (fare_amount IS NULL OR pickup_datetime IS NULL) AS incomplete,
       10 * incomplete <= trips AS promoted,
       CASE WHEN promoted THEN trips ELSE 0 END AS gold_rows
FROM silver_trips
GROUP BY date
