WITH days AS (
    SELECT pickup_datetime::DATE AS pickup_day, sum(paid) AS revenue
    FROM {{shared/silver_located}}
    WHERE pickup_datetime IS NOT NULL AND paid IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(revenue) FROM days WHERE pickup_day BETWEEN day.pickup_day - 6 AND day.pickup_day) AS revenue_7d,
       (SELECT sum(revenue) FROM days WHERE pickup_day <= day.pickup_day) AS running_revenue,
       revenue / (SELECT revenue FROM days WHERE pickup_day = day.pickup_day - 7) AS week_ratio
FROM days day
