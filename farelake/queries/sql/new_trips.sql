WITH arrivals AS (
    SELECT *, false AS is_held FROM {{distinct_raw_trips}}
    UNION ALL
    SELECT *, true FROM {{shared/silver}}
)
SELECT * EXCLUDE (date, is_held), min(date) AS date FROM arrivals GROUP BY ALL HAVING NOT bool_or(is_held)
