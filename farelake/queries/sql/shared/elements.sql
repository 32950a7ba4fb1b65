-- One row per element of each request body that is a JSON array.
WITH lists AS (
    SELECT batch_id, make_timestamp(epoch_us(received_at)) AS received_at,
           json_extract(CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[') THEN body END, '$[*]') AS items
    FROM ingest_batches
), elements AS (
    SELECT batch_id, received_at, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS element
    FROM lists
)
SELECT *,
       json_extract_string(element, '$.key') AS key,
       CASE
           WHEN json_type(element) <> 'OBJECT' THEN 'not_an_object'
           WHEN json_type(element, '$.key') IS NULL THEN 'no_key'
           WHEN json_type(element, '$.key') = 'NULL' THEN 'null_key'
           ELSE 'keyed'
       END AS kind
FROM elements
