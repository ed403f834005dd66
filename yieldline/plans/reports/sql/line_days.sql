-- with: flagged_tests
SELECT test_date, line_code, count(*) AS n, sum(good) AS good
FROM flagged_tests JOIN production_lines USING (line_id)
GROUP BY ALL
