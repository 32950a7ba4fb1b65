SELECT DISTINCT * EXCLUDE (corrupt_line) FROM {{decoded_lines}} WHERE date = '2025-03-05'
