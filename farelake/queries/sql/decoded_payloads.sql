WITH payloads AS (SELECT value, date FROM raw_payloads) SELECT * FROM {{shared/decoded}}
