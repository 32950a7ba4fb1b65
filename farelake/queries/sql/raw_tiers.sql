SELECT date,
       CASE WHEN date::DATE >= (SELECT max(date)::DATE - 6 FROM raw_payloads) THEN 'raw' ELSE 'archive' END AS tier,
       count(*) AS row_count,
       count(*) - count(value) AS null_values,
       coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM raw_payloads
GROUP BY date
