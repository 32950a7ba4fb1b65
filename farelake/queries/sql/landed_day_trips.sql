SELECT * FROM {{distinct_topic_trips}} WHERE date = '2025-03-27'
