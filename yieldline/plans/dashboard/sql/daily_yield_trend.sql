-- with: targeted_tests
SELECT test_date, avg(good) AS first_pass_yield FROM targeted_tests GROUP BY ALL
