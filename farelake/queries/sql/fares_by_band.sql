SELECT least(floor(km), 30)::INTEGER AS band_km, count(*) AS trips, avg(km) AS avg_km, avg(paid) AS avg_fare,
       quantile_cont(paid, 0.5) AS median_fare, quantile_cont(paid, 0.9) AS p90_fare
FROM {{shared/silver_located}}
WHERE paid IS NOT NULL AND km IS NOT NULL
GROUP BY ALL
