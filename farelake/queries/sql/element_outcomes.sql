SELECT batch_id, pos,
       CASE kind WHEN 'keyed' THEN 'published' WHEN 'null_key' THEN 'no_key' ELSE kind END AS outcome,
       key
FROM {{shared/elements}}
UNION ALL
SELECT batch_id, -1, 'not_a_list', NULL FROM {{list_bodies}} WHERE NOT is_list
