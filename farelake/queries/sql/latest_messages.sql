SELECT key, value, msg_time, partition_id, msg_offset
FROM {{shared/messages}}
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC) = 1
    AND value IS NOT NULL
