-- with: targeted_tests
SELECT coalesce(product_code, '(all)') AS product_selection,
       CASE 0 WHEN grouping(test_date) THEN 'daily_trend' WHEN grouping(line_code) THEN 'by_line'
              WHEN grouping(station_code) THEN 'by_station'
              WHEN grouping(shift_name) THEN 'by_shift' ELSE 'kpis' END AS visual,
       coalesce(test_date::VARCHAR, line_code, station_code, shift_name, '(all)') AS label,
       count(*) AS total_tests, sum(bad)::BIGINT AS failed_units,
       avg(good) AS first_pass_yield, avg(bad) AS defect_rate,
       avg(cycle_time_seconds) AS average_cycle_time, avg(on_target) AS cycle_target_attainment
FROM targeted_tests JOIN production_lines USING (line_id) JOIN test_stations USING (station_id)
GROUP BY ROLLUP (product_code), GROUPING SETS ((), test_date, line_code, station_code, shift_name)
HAVING count(*) > 0
