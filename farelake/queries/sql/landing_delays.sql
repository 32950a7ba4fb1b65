WITH waits AS (
    SELECT strftime(make_timestamp(epoch_us(batch_time)), '%Y-%m-%d') AS date, partition_id,
           floor(epoch_us(batch_time) / 1e6) - floor(epoch_us(msg_time) / 1e6) AS seconds
    FROM topic_messages JOIN saved_offsets USING (partition_id)
    WHERE is_committed AND next_offset > msg_offset
    QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY next_offset, micro_batch) = 1
)
SELECT date, partition_id, count(*) AS messages, quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds, max(seconds) AS max_seconds
FROM waits
GROUP BY ALL
