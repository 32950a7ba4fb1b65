SELECT * FROM {{shared/silver}} WHERE date NOT IN (SELECT date FROM raw_payloads)
UNION ALL
SELECT * FROM {{distinct_raw_trips}}
