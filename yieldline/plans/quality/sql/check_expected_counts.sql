-- with: clean_results
SELECT *, observed = expected AS passed
FROM (SELECT unnest(['raw_rows', 'clean_rows', 'rejected_rows', 'pass_rows', 'fail_rows'])
                 AS check_name,
             unnest([count(*), count(outcome), count(*) - count(outcome),
                     count(*) FILTER (outcome = 'PASS'), count(*) FILTER (outcome = 'FAIL')])
                 AS observed,
             unnest([8000, 8000, 0, 7558, 442])::BIGINT AS expected
      FROM raw_test_results LEFT JOIN clean_results ON test_result_id = raw_id)
