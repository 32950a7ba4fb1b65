SELECT partition_id, msg_offset, micro_batch, strftime(make_timestamp(epoch_us(batch_time)), '%Y-%m-%d') AS date, value
FROM (FROM {{shared/messages}} ANTI JOIN raw_payloads USING (value)) JOIN saved_offsets USING (partition_id)
WHERE value IS NOT NULL AND is_committed AND next_offset > msg_offset
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY next_offset, micro_batch) = 1
