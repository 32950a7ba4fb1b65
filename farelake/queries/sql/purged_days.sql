SELECT date,
       count(*) AS rows_before,
       count(*) FILTER (key IN (SELECT key FROM {{shared/messages}} WHERE value IS NULL)) AS removed,
       rows_before - removed AS rows_after,
       removed > 0 AS rewritten
FROM silver_trips
GROUP BY date
