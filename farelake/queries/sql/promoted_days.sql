SELECT * FROM {{shared/silver}} WHERE date IN ('2025-02-11', '2025-02-12')
