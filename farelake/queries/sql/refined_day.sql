SELECT * FROM {{distinct_raw_trips}} WHERE date = '2025-03-05'
