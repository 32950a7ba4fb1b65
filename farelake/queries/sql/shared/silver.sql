-- Silver, with pickup times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(pickup_datetime)) AS pickup_datetime) FROM silver_trips
