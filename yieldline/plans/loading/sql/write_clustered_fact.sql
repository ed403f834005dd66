SELECT strftime(tested_at, '%Y-%m') AS test_month, line_id, count(*) AS tested_units,
       count(*) FILTER (outcome = 'FAIL') AS failed_units,
       sum(cycle_time_seconds)::DECIMAL(20, 2) AS total_cycle_seconds,
       min(tested_at) AS first_tested_at, max(tested_at) AS last_tested_at
FROM test_results
GROUP BY ALL
