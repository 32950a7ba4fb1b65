SELECT DISTINCT * EXCLUDE (partition_id, msg_offset, msg_time) FROM {{shared/topic_trips}}
