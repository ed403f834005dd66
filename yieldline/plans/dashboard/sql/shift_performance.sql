-- with: targeted_tests
SELECT shift_name, avg(bad) AS defect_rate, avg(on_target) AS cycle_target_attainment
FROM targeted_tests
GROUP BY ALL
