SELECT * EXCLUDE (date), min(date) AS date, max(date) AS last_date, count(*) AS arrivals
FROM {{shared/silver}}
GROUP BY ALL
