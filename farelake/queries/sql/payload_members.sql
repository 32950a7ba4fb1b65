WITH objects AS (
    SELECT date, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS object
    FROM raw_payloads
), members AS (
    SELECT date, unnest(json_keys(object)) AS member, unnest(json_type(object, '$.*')) AS kind FROM objects
)
SELECT member,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
       member IN ('key', 'fare_amount', 'pickup_datetime', 'pickup_longitude', 'pickup_latitude',
                  'dropoff_longitude', 'dropoff_latitude', 'passenger_count') AS in_schema,
       count(*) AS payloads,
       count(DISTINCT date) AS days,
       min(date) AS first_date,
       max(date) AS last_date
FROM members
GROUP BY ALL
