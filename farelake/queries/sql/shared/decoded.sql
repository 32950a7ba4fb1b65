-- The trip and status in each value of a relation named payloads, followed by its other columns.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS object
    FROM payloads
), members AS (
    SELECT *,
           json_extract_string(object, ['$.key', '$.fare_amount', '$.pickup_datetime', '$.pickup_longitude',
               '$.pickup_latitude', '$.dropoff_longitude', '$.dropoff_latitude', '$.passenger_count']) AS texts,
           json_type(object, ['$.key', '$.fare_amount', '$.pickup_datetime', '$.pickup_longitude',
               '$.pickup_latitude', '$.dropoff_longitude', '$.dropoff_latitude', '$.passenger_count']) AS types
    FROM parsed
), typed AS (
    SELECT *,
           [CASE WHEN types[i] IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR texts[i] IN ('NaN', 'Infinity', '-Infinity')
                 THEN try_cast(texts[i] AS DOUBLE) END FOR i IN [2, 4, 5, 6, 7]] AS numbers,
           make_timestamp(CASE
               WHEN types[3] IN ('BIGINT', 'UBIGINT') THEN try_cast(texts[3] AS BIGINT) * 1000000
               WHEN regexp_full_match(texts[3], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?( UTC|Z)?')
                   THEN epoch_us(try_cast(texts[3] AS TIMESTAMP))
               WHEN regexp_full_match(texts[3], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d')
                   THEN epoch_us(try_cast(texts[3] AS TIMESTAMPTZ))
           END) AS instant,
           CASE WHEN types[8] IN ('BIGINT', 'UBIGINT') THEN try_cast(texts[8] AS INTEGER) END AS heads
    FROM members
)
SELECT texts[1] AS key,
       numbers[1] AS fare_amount,
       instant AS pickup_datetime,
       numbers[2] AS pickup_longitude,
       numbers[3] AS pickup_latitude,
       numbers[4] AS dropoff_longitude,
       numbers[5] AS dropoff_latitude,
       heads AS passenger_count,
       * EXCLUDE (value, object, texts, types, numbers, instant, heads),
       CASE
           WHEN value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') THEN 'empty'
           WHEN object IS NULL THEN 'malformed'
           WHEN list_count(texts[2:]) > list_count(numbers) + (instant IS NOT NULL)::INT + (heads IS NOT NULL)::INT
               THEN 'mistyped'
           ELSE 'ok'
       END AS status
FROM typed
