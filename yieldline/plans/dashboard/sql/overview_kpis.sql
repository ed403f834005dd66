-- with: targeted_tests
SELECT count(*) AS total_tests, avg(good) AS first_pass_yield,
       count(*) FILTER (bad = 1) AS failed_units, avg(cycle_time_seconds) AS average_cycle_time
FROM targeted_tests
