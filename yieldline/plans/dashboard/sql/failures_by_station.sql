-- with: targeted_tests
SELECT station_code, sum(bad)::BIGINT AS failed_units
FROM targeted_tests JOIN test_stations USING (station_id)
GROUP BY ALL
