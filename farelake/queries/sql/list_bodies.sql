SELECT batch_id, coalesce(json_valid(body) AND regexp_matches(body, '^\s*\['), false) AS is_list FROM ingest_batches
