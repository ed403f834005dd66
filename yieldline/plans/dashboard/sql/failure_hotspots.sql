-- with: flagged_tests
SELECT line_code, station_code, coalesce(failure_description, '(blank)') AS failure_description,
       sum(bad)::BIGINT AS failed_units, avg(bad) AS defect_rate,
       sum(bad) / sum(count(*)) OVER (PARTITION BY line_code, station_code) AS hotspot_rate
FROM flagged_tests
JOIN production_lines USING (line_id) JOIN plants USING (plant_id)
JOIN test_stations USING (station_id) LEFT JOIN failure_modes USING (failure_mode_id)
GROUP BY 1, 2, 3
