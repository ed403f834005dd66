-- with: result_detail, merged_detail
WITH tests AS (
    SELECT 'before' AS stage, * FROM result_detail
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM merged_detail
), seen (stage, view_name, label, view_row, fail_count) AS (
    SELECT stage, 'v_test_detail', product_code, test_result_id::VARCHAR, fail_count FROM tests
    UNION ALL
    SELECT stage, 'v_yield_daily', line_code, test_date || product_code, fail_count FROM tests
    UNION ALL
    SELECT stage, 'v_station_performance', station_code, '', fail_count FROM tests
    UNION ALL
    SELECT stage, 'v_failure_pareto', failure_code, '', 1 FROM tests
    WHERE fail_count = 1 AND failure_code IS NOT NULL
)
SELECT stage, view_name, label, count(DISTINCT view_row) AS view_rows, count(*) AS units,
       sum(fail_count)::BIGINT AS failed_units
FROM seen GROUP BY stage, view_name, label
