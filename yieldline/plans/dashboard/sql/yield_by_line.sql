-- with: targeted_tests
SELECT line_code, avg(good) AS first_pass_yield
FROM targeted_tests JOIN production_lines USING (line_id)
GROUP BY ALL
