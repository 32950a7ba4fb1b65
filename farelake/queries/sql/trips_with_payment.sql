WITH widened AS (
    SELECT *, CASE WHEN date >= '2025-03-17' AND json_valid(value) THEN value END AS newer FROM raw_payloads
), payloads AS (
    SELECT value,
           CASE WHEN json_type(newer, '$.tip_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR json_extract_string(newer, '$.tip_amount') IN ('NaN', 'Infinity', '-Infinity')
                THEN try_cast(json_extract_string(newer, '$.tip_amount') AS DOUBLE) END AS tip_amount,
           json_extract_string(newer, '$.payment_type') AS payment_type,
           date
    FROM widened
)
SELECT DISTINCT * EXCLUDE (status) FROM {{shared/decoded}}
