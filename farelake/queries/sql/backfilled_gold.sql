SELECT * FROM {{distinct_raw_trips}}
UNION
SELECT * EXCLUDE (corrupt_line) FROM {{decoded_lines}}
