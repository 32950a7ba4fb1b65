SELECT * REPLACE ('2025-03-07' AS date) FROM {{shared/silver}}
