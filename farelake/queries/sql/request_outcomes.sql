WITH counted AS (
    SELECT batch_id, is_list, count(pos) AS total,
           count(pos) FILTER (kind IN ('no_key', 'not_an_object')) AS bad,
           min(pos) FILTER (kind IN ('no_key', 'not_an_object')) AS first_bad
    FROM {{list_bodies}} LEFT JOIN {{shared/elements}} USING (batch_id)
    GROUP BY ALL
)
SELECT batch_id,
       CASE WHEN NOT is_list THEN 400 WHEN bad > 0 THEN 500 ELSE 200 END AS status,
       CASE WHEN is_list THEN total END AS records,
       CASE WHEN is_list THEN bad END AS bad_records,
       coalesce(first_bad, total) AS published
FROM counted
