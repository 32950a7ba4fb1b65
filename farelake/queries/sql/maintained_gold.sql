WITH payloads AS (
    SELECT value, date FROM raw_payloads
    UNION ALL
    SELECT value, date FROM {{lost_messages}}
    UNION ALL
    SELECT value, date FROM {{uncommitted_messages}}
), trips AS (
    SELECT DISTINCT * EXCLUDE (status) FROM {{shared/decoded}}
    UNION ALL
    SELECT * FROM {{shared/silver}} WHERE date NOT IN (SELECT date FROM payloads)
)
SELECT * FROM trips ANTI JOIN (SELECT key FROM {{shared/messages}} WHERE value IS NULL) USING (key)
