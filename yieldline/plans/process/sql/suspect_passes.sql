-- with: flagged_tests
SELECT test_result_id, serial_number, station_id, tested_at, count(*) OVER w AS nearby_tests,
       (sum(bad) OVER w)::BIGINT AS nearby_failures
FROM flagged_tests
WINDOW w AS (PARTITION BY station_id ORDER BY tested_at
             RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 60 MINUTES FOLLOWING)
QUALIFY good = 1 AND nearby_failures >= 2 AND 5 * nearby_failures >= nearby_tests
