-- with: targeted_tests
SELECT product_code, coalesce(station_code, '(all)') AS station_code, count(*) AS tested_units,
       target_cycle_seconds, avg(on_target) AS attainment,
       quantile_cont(cycle_time_seconds::DOUBLE, 0.5) AS p50_cycle_seconds,
       quantile_cont(cycle_time_seconds::DOUBLE, 0.95) AS p95_cycle_seconds,
       quantile_cont(cycle_time_seconds::DOUBLE, 0.99) AS p99_cycle_seconds,
       p50_cycle_seconds / nullif(target_cycle_seconds, 0) AS median_to_target
FROM targeted_tests JOIN test_stations USING (station_id)
GROUP BY product_code, target_cycle_seconds, ROLLUP (station_code)
