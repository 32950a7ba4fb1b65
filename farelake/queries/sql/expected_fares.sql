WITH training AS (SELECT paid, km FROM {{shared/silver_located}} WHERE paid <= 250 AND km <= 50)
SELECT partition_id, msg_offset, km AS distance_km, fare_amount,
       (SELECT regr_intercept(paid, km) FROM training) + km * (SELECT regr_slope(paid, km) FROM training)
           AS expected_fare
FROM {{shared/topic_located}}
WHERE km <= 50
