WITH counted AS (
    SELECT date, (date::DATE - pickup_datetime::DATE)::INTEGER AS delay_days, count(*) AS trips
    FROM {{shared/silver}}
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       trips / sum(trips) OVER (PARTITION BY date) AS share,
       sum(trips) OVER (PARTITION BY date ORDER BY delay_days) / sum(trips) OVER (PARTITION BY date) AS cumulative_share
FROM counted
