-- with: flagged_tests
SELECT station_code, window_start, count(*) AS tested_units, sum(bad)::BIGINT AS failed_units,
       avg(bad) AS defect_rate
FROM (SELECT *, test_date + to_hours(hour(tested_at) // 2 * 2 - unnest([0, 2, 4, 6]))
                    AS window_start
      FROM flagged_tests JOIN test_stations USING (station_id))
GROUP BY 1, 2
HAVING failed_units >= 3 AND 100 * failed_units >= 15 * tested_units
