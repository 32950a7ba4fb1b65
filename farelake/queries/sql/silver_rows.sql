SELECT * FROM {{shared/silver}}
