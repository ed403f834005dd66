-- with: flagged_tests
-- Each test four times, under its line, product, station and shift.
SELECT plant_id, line_code, good, unnest(['line', 'product', 'station', 'shift']) AS dimension,
       unnest([line_code, product_code, station_code, shift_name]) AS segment
FROM flagged_tests
JOIN production_lines USING (line_id) JOIN products USING (product_id)
JOIN test_stations USING (station_id)
