SELECT partition_id, msg_offset, date FROM {{shared/messages}}
