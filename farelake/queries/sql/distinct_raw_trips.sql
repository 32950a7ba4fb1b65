SELECT DISTINCT * EXCLUDE (status) FROM {{decoded_payloads}}
