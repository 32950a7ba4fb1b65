WITH strict AS (
    WITH payloads AS (SELECT value, date, CASE WHEN json_valid(value) THEN value END AS text FROM raw_payloads)
    SELECT *, status = 'ok' AND (key IS NOT NULL OR pickup_datetime IS NOT NULL OR coalesce(fare_amount,
        pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count) IS NOT NULL) AS accepted
    FROM {{shared/decoded}}
), unwrapped AS (
    SELECT date, CASE
        WHEN json_keys(text) = ['value'] THEN text ->> '$.value'
        WHEN json_type(text) = 'VARCHAR' THEN text ->> '$'
        WHEN json_array_length(text) = 1 THEN text ->> '$[0]'
        ELSE text
    END AS content
    FROM strict
    WHERE NOT accepted
), respelled AS (
    -- Correct the text itself: unquote numbers, turn decimal commas into points, and cut .0 off the count.
    SELECT date, content
        .regexp_replace('("(?:\w+itude|fare_amount|passenger_count)":\s*)"(-?\d+(?:\.\d+)?)"', '\1\2', 'g')
        .regexp_replace('("(?:\w+itude|fare_amount|passenger_count)":\s*)"(-?\d+),(\d\d?|\d{4,})"', '\1\2.\3', 'g')
        .regexp_replace('("passenger_count":\s*-?\d+)\.0+\b', '\1') AS value
    FROM unwrapped
), lenient AS (
    WITH payloads AS (FROM respelled) FROM {{shared/decoded}}
)
SELECT * EXCLUDE (status) FROM lenient
WHERE status = 'ok' AND (key IS NOT NULL OR pickup_datetime IS NOT NULL OR coalesce(fare_amount,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count) IS NOT NULL)
EXCEPT
SELECT * EXCLUDE (text, status, accepted) FROM strict WHERE accepted
