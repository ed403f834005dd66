SELECT * EXCLUDE (source_row_number, lot_id, line_id, plant_id, product_id, station_id,
                  failure_mode_id, country, timezone_name),
       CAST(tested_at AS DATE) AS test_date,
       isoyear(tested_at)::INT AS test_year,
       weekofyear(tested_at)::INT AS test_week,
       if(outcome = 'PASS', 1, 0) AS pass_count,
       if(outcome = 'FAIL', 1, 0) AS fail_count,
       cycle_time_seconds - target_cycle_seconds AS cycle_variance_seconds
FROM test_results
JOIN (SELECT lot_id, lot_code FROM production_lots) USING (lot_id)
JOIN production_lines USING (line_id)
JOIN plants USING (plant_id)
JOIN products USING (product_id)
JOIN test_stations USING (station_id)
LEFT JOIN failure_modes USING (failure_mode_id)
