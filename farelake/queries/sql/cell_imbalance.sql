WITH taken AS (FROM {{shared/silver_located}} WHERE hour IS NOT NULL AND km IS NOT NULL),
ends(cell_x, cell_y, hour, change) AS (
    SELECT from_x, from_y, hour, -1 FROM taken UNION ALL SELECT to_x, to_y, hour, 1 FROM taken
)
SELECT cell_x, cell_y, hour,
       count(*) FILTER (change < 0) AS pickups,
       count(*) FILTER (change > 0) AS dropoffs,
       sum(change)::BIGINT AS net,
       (sum(sum(change)) OVER (PARTITION BY cell_x, cell_y ORDER BY hour))::BIGINT AS running_net
FROM ends
GROUP BY cell_x, cell_y, hour
