-- with: flagged_tests
SELECT operator_code, count(*) AS tested_units, sum(bad)::BIGINT AS failed_units,
       sum(rate) AS expected_failures,
       failed_units / nullif(expected_failures, 0) AS failure_ratio,
       (failed_units - expected_failures) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM (SELECT *, avg(bad) OVER (PARTITION BY line_id, station_id, shift_name) AS rate
      FROM flagged_tests)
GROUP BY operator_code
