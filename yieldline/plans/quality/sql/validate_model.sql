WITH counts (check_name, observed) AS (
    SELECT 'row_count', count(*) FROM test_results
    UNION ALL SELECT 'outcome_consistency', count(*) FROM test_results
              WHERE outcome = if(failure_mode_id IS NULL, 'FAIL', 'PASS')
    UNION ALL SELECT 'test_lot', count(*) FROM test_results ANTI JOIN production_lots USING (lot_id)
    UNION ALL SELECT 'test_line', count(*)
              FROM test_results ANTI JOIN production_lines USING (line_id)
    UNION ALL SELECT 'test_product', count(*)
              FROM test_results ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'test_station', count(*)
              FROM test_results ANTI JOIN test_stations USING (station_id)
    UNION ALL SELECT 'test_failure_mode', count(failure_mode_id)
              FROM test_results ANTI JOIN failure_modes USING (failure_mode_id)
    UNION ALL SELECT 'lot_line', count(*)
              FROM production_lots ANTI JOIN production_lines USING (line_id)
    UNION ALL SELECT 'lot_product', count(*)
              FROM production_lots ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'line_plant', count(*) FROM production_lines ANTI JOIN plants USING (plant_id)
)
SELECT *, if(check_name = 'row_count', 1000, 0)::BIGINT AS expected_min,
       if(check_name = 'row_count', 10000, 0)::BIGINT AS expected_max,
       observed BETWEEN expected_min AND expected_max AS passed
FROM counts
