-- with: targeted_tests
SELECT count(*) FILTER (bad = 1) AS failed_units, avg(bad) AS defect_rate,
       avg(on_target) AS cycle_target_attainment
FROM targeted_tests
