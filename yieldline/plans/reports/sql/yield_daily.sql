-- with: flagged_tests
SELECT test_date, plant_code, line_code, product_code,
       count(good) AS tested_units, sum(good)::BIGINT AS passed_units,
       sum(bad)::BIGINT AS failed_units,
       ((20000 * sum(good) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
           AS first_pass_yield_pct,
       ((2 * sum(hundredths) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(8, 2)
           AS avg_cycle_seconds
FROM flagged_tests
JOIN production_lines USING (line_id) JOIN plants USING (plant_id) JOIN products USING (product_id)
GROUP BY ALL
