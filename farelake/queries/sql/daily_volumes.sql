WITH counts AS (
    SELECT date::DATE AS day, count(*) AS held FROM silver_trips GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM counts
), compared AS (
    SELECT day, held,
           (SELECT median(earlier.held) FROM counts earlier WHERE calendar.day - earlier.day BETWEEN 1 AND 14) AS usual
    FROM calendar LEFT JOIN counts USING (day)
)
SELECT day::VARCHAR AS date, coalesce(held, 0) AS row_count, usual::DOUBLE AS usual_rows,
       CASE
           WHEN held IS NULL THEN 'missing'
           WHEN held > 1.5 * usual THEN 'surge'
           WHEN 1.5 * held < usual THEN 'slump'
           ELSE 'normal'
       END AS verdict
FROM compared
