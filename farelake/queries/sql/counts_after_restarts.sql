SELECT run_no::INTEGER AS run_no, date, count(*) AS messages, count(*) - count(value) AS null_values
FROM {{shared/messages}} JOIN range(1, 4) runs(run_no) ON run_no = 3 OR date < '2025-03-27'
GROUP BY ALL
