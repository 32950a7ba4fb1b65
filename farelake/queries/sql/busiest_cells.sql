SELECT hour,
       (row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, from_x, from_y))::INTEGER AS place,
       from_x AS cell_x,
       from_y AS cell_y,
       count(*) AS pickups,
       count(*) / sum(count(*)) OVER (PARTITION BY hour) AS share
FROM {{shared/silver_located}}
WHERE hour IS NOT NULL AND has_pickup
GROUP BY hour, from_x, from_y
QUALIFY place <= 10
