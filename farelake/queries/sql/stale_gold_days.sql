SELECT date, rows_after AS silver_rows, rows_before AS gold_rows,
       replace(action, 'no_raw', 'current') AS action, rows_after
FROM {{stale_days}}
