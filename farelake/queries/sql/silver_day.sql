SELECT * FROM {{shared/silver}} WHERE date = '2025-02-11'
