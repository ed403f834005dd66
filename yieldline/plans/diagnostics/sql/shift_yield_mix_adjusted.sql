-- with: flagged_tests
SELECT shift_name, count(*) AS tested_units, sum(bad)::BIGINT AS failed_units,
       sum(cell_rate) AS expected_failures,
       failed_units / nullif(expected_failures, 0) AS failure_ratio,
       failure_ratio * any_value(overall_rate) AS adjusted_defect_rate
FROM (SELECT *, avg(bad) OVER (PARTITION BY line_id, station_id) AS cell_rate,
             avg(bad) OVER () AS overall_rate
      FROM flagged_tests)
GROUP BY shift_name
