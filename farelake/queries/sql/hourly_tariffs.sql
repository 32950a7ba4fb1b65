WITH training AS (
    SELECT hour, paid, km FROM {{shared/silver_located}} WHERE hour IS NOT NULL AND paid <= 250 AND km <= 50
), lines AS (
    SELECT hour, regr_intercept(paid, km) AS base_fare, regr_slope(paid, km) AS per_km
    FROM training
    GROUP BY hour
    HAVING count(DISTINCT km) >= 3
)
SELECT hour, count(*) AS trips, base_fare, per_km, sqrt(avg((paid - base_fare - per_km * km) ** 2)) AS rmse
FROM training LEFT JOIN lines USING (hour)
GROUP BY ALL
