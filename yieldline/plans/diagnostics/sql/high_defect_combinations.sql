-- with: flagged_tests
SELECT coalesce(line_code, '(all)') AS line_code, coalesce(product_code, '(all)') AS product_code,
       coalesce(station_code, '(all)') AS station_code, coalesce(shift_name, '(all)') AS shift_name,
       count(*) AS tested_units, sum(bad)::BIGINT AS failed_units,
       avg(bad) * max(fleet_tests) / max(fleet_failures) AS lift
FROM (SELECT *, count(*) OVER () AS fleet_tests, sum(bad) OVER () AS fleet_failures
      FROM flagged_tests
      JOIN production_lines USING (line_id) JOIN products USING (product_id)
      JOIN test_stations USING (station_id))
GROUP BY CUBE (line_code, product_code, station_code, shift_name)
HAVING count(*) >= 30 AND sum(bad) > 0
   AND sum(bad) * max(fleet_tests) >= 2 * count(*) * max(fleet_failures)
