WITH RECURSIVE rides AS (
    FROM {{shared/silver_located}}
    WHERE key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY key) <= 20 AND km IS NOT NULL
), links AS (
    SELECT DISTINCT one.key AS a, other.key AS b
    FROM rides one JOIN rides other USING (pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude)
    WHERE one.key <> other.key AND abs(epoch_us(one.pickup_datetime) - epoch_us(other.pickup_datetime)) <= 60000000
), reached(key, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT key, b FROM reached JOIN links ON a = other
)
SELECT key, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY key
