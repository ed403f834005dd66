-- with: result_detail
WITH totals (view_name, view_rows, observed_units, expected_units) AS (
    SELECT 'v_test_detail', count(*), count(*), (SELECT count(*) FROM test_results)
    FROM result_detail
    UNION ALL
    SELECT 'v_yield_daily', count(DISTINCT (test_date, line_code, product_code)), count(*),
           (SELECT count(*) FROM test_results)
    FROM result_detail
    UNION ALL
    SELECT 'v_station_performance', count(DISTINCT station_code), count(*),
           (SELECT count(*) FROM test_results)
    FROM result_detail
    UNION ALL
    SELECT 'v_failure_pareto', count(DISTINCT failure_code), count(failure_code),
           (SELECT count(*) FILTER (outcome = 'FAIL') FROM test_results)
    FROM result_detail WHERE fail_count = 1
)
SELECT *, observed_units = expected_units AS passed FROM totals
