-- with: targeted_tests
SELECT coalesce(plant_code, '(all)') AS plant_code, coalesce(product_code, '(all)') AS product_code,
       coalesce(station_code, '(all)') AS station_code, coalesce(shift_name, '(all)') AS shift_name,
       count(*) AS total_tests, sum(good)::BIGINT AS passed_units, sum(bad)::BIGINT AS failed_units,
       avg(good) AS first_pass_yield, avg(bad) AS defect_rate,
       avg(cycle_time_seconds) AS average_cycle_time, avg(on_target) AS cycle_target_attainment
FROM targeted_tests
JOIN production_lines USING (line_id) JOIN plants USING (plant_id)
JOIN test_stations USING (station_id)
GROUP BY CUBE (plant_code, product_code, station_code, shift_name)
HAVING count(*) > 0
