WITH sizes AS (SELECT date, count(*) AS trips FROM {{distinct_raw_trips}} GROUP BY date),
attempts(attempt, run_date) AS (
    VALUES (1, '2025-03-03'), (2, '2025-03-04'), (3, '2025-03-05'), (4, '2025-03-05'), (5, '2025-03-06')
)
SELECT attempt, run_date,
       CASE WHEN trips IS NULL THEN 'failed' WHEN attempt = 3 THEN 'stopped' ELSE 'ok' END AS status,
       coalesce(sum(trips) FILTER (attempt <> 4) OVER (ORDER BY attempt), 0)::BIGINT AS silver_rows,
       coalesce(sum(trips) FILTER (attempt <> 3) OVER (ORDER BY attempt), 0)::BIGINT AS gold_rows
FROM attempts LEFT JOIN sizes ON date = run_date
