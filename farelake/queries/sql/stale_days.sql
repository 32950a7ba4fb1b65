WITH wanted AS {{distinct_raw_trips}},
held AS {{shared/silver}},
differences AS (
    SELECT date, 'held' AS kind FROM held
    UNION ALL SELECT date, 'wanted' FROM wanted
    UNION ALL SELECT date, 'missing' FROM (FROM wanted EXCEPT FROM held)
    UNION ALL SELECT date, 'extra' FROM (FROM held EXCEPT ALL FROM wanted) WHERE date IN (SELECT date FROM wanted)
)
SELECT date,
       count(*) FILTER (kind = 'held') AS rows_before,
       count(*) FILTER (kind = 'missing') AS missing,
       count(*) FILTER (kind = 'extra') AS extra,
       CASE
           WHEN NOT bool_or(kind = 'wanted') THEN 'no_raw'
           WHEN rows_before = 0 THEN 'added'
           WHEN missing + extra = 0 THEN 'current'
           ELSE 'rebuilt'
       END AS action,
       rows_before + missing - extra AS rows_after
FROM differences
GROUP BY date
