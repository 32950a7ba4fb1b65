SELECT value, date
FROM {{shared/messages}} message
WHERE NOT EXISTS (
    FROM saved_offsets saved
    WHERE is_committed AND saved.partition_id = message.partition_id AND next_offset > msg_offset
)
