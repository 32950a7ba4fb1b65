SELECT * FROM {{shared/silver}} WHERE date <> '2025-03-05'
UNION ALL
SELECT * FROM {{refined_day}}
