SELECT value, date FROM raw_payloads
