WITH posted AS (
    SELECT batch_id, body, make_timestamp(epoch_us(received_at)) AS received_at,
           json_array_length(CASE WHEN json_valid(body) THEN body END)::BIGINT AS records
    FROM ingest_batches
)
SELECT batch_id, first(batch_id) OVER copies AS first_batch_id, records,
       date_diff('second', first(received_at) OVER copies, received_at) AS delay_seconds,
       received_at::DATE > first(received_at::DATE) OVER copies AS on_later_day
FROM posted
WHERE records > 0
WINDOW copies AS (PARTITION BY body ORDER BY received_at, batch_id)
QUALIFY batch_id <> first_batch_id
