SELECT batch_id, pos,
       CASE json_extract(element, '$.key')::VARCHAR
           WHEN 'null' THEN 'None' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE key
       END AS key
FROM {{shared/accepted}}
