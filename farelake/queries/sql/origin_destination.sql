WITH routes AS (
    SELECT from_x, from_y, to_x, to_y, count(*) AS trips, avg(paid) AS avg_fare
    FROM {{shared/silver_located}}
    WHERE km IS NOT NULL
    GROUP BY ALL
)
SELECT route.*,
       route.trips / sum(route.trips) OVER (PARTITION BY route.from_x, route.from_y) AS origin_share,
       coalesce(back.trips, 0) AS return_trips
FROM routes route LEFT JOIN routes back
    ON (back.from_x, back.from_y, back.to_x, back.to_y) = (route.to_x, route.to_y, route.from_x, route.from_y)
