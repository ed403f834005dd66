-- with: flagged_tests
SELECT plant_name, line_name, count(good) AS tested_units, sum(good)::BIGINT AS passed_units,
       ((20000 * sum(good) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS yield_pct
FROM flagged_tests JOIN production_lines USING (line_id) JOIN plants USING (plant_id)
GROUP BY ALL
