-- The trip in each message, with the message's place and time.
WITH payloads AS (SELECT value, partition_id, msg_offset, msg_time, date FROM {{shared/messages}})
SELECT * EXCLUDE (status) FROM {{shared/decoded}}
