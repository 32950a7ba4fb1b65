WITH positions AS (
    SELECT partition_id, max(next_offset) FILTER (is_committed) AS committed_offset FROM saved_offsets GROUP BY ALL
), marked AS (
    SELECT *, msg_offset >= coalesce(committed_offset, msg_offset) AS is_pending
    FROM {{shared/messages}} FULL JOIN positions USING (partition_id)
)
SELECT partition_id, committed_offset,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (is_pending) AS pending_messages,
       coalesce(sum(value_bytes) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
       min(msg_time) FILTER (is_pending) AS oldest_pending
FROM marked
GROUP BY partition_id, committed_offset
