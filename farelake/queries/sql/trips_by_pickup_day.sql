SELECT DISTINCT * EXCLUDE (date), pickup_datetime::DATE AS pickup_day
FROM {{shared/silver}}
WHERE pickup_datetime IS NOT NULL
