-- with: targeted_tests
SELECT drill_level, period,
       count(*) AS total_tests, sum(good)::BIGINT AS passed_units, sum(bad)::BIGINT AS failed_units,
       avg(good) AS first_pass_yield, avg(bad) AS defect_rate,
       avg(cycle_time_seconds) AS average_cycle_time, avg(on_target) AS cycle_target_attainment
FROM (SELECT *, unnest(['total', 'year', 'quarter', 'month', 'day']) AS drill_level,
             unnest(['(all)', year(test_date)::VARCHAR,
                     year(test_date) || ' Qtr ' || quarter(test_date),
                     strftime(test_date, '%Y-%m'), test_date::VARCHAR]) AS period
      FROM targeted_tests)
GROUP BY ALL
