-- The topic with keys and values as text. The pattern matches one character, or as much of one as is valid.
WITH patterned AS (
    SELECT *,
           '[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
           || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..' AS sequence
    FROM topic_messages
)
SELECT coalesce(try(decode(key)), array_to_string(
           [coalesce(try(decode(unhex(part))), chr(65533)) FOR part IN regexp_extract_all(hex(key), sequence)], ''
       )) AS key,
       coalesce(try(decode(value)), array_to_string(
           [coalesce(try(decode(unhex(part))), chr(65533)) FOR part IN regexp_extract_all(hex(value), sequence)], ''
       )) AS value,
       octet_length(patterned.value) AS value_bytes,
       partition_id,
       msg_offset,
       make_timestamp(epoch_us(msg_time)) AS msg_time,
       strftime(make_timestamp(epoch_us(msg_time)), '%Y-%m-%d') AS date
FROM patterned
