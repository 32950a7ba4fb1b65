WITH banded AS (
    SELECT *, least(floor(km), 30)::INTEGER AS band_km
    FROM {{shared/silver_located}}
    WHERE paid IS NOT NULL AND km IS NOT NULL
), usual AS (
    SELECT band_km, list(paid ORDER BY paid)[(count(*) + 1) // 2] AS usual_fare FROM banded GROUP BY ALL
)
SELECT key, pickup_datetime, date, fare_amount, band_km, usual_fare,
       CASE WHEN fare_amount > usual_fare THEN 'high' ELSE 'low' END AS side
FROM banded JOIN usual USING (band_km)
WHERE fare_amount > 4 * usual_fare OR fare_amount < usual_fare / 4
