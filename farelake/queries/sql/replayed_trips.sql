SELECT 'taxi_fare_data' AS topic, key AS message_key, * EXCLUDE (date) FROM {{shared/silver}} WHERE key IS NOT NULL
