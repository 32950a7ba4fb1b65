-- The elements before the first bad one of their request.
SELECT * FROM {{shared/elements}}
QUALIFY bool_and(kind IN ('keyed', 'null_key')) OVER (PARTITION BY batch_id ORDER BY pos)
