SELECT date_trunc('hour', pickup_datetime) AS hour_start,
       count(*) AS trips,
       count(paid) AS paid_trips,
       coalesce(sum(paid), 0) AS revenue
FROM (SELECT DISTINCT * EXCLUDE (partition_id, msg_offset, msg_time, date) FROM {{shared/topic_located}})
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
