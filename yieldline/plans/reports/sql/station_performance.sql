-- with: flagged_tests
WITH stations AS (
    SELECT station_id, count(*) AS n, sum(good) AS good, sum(bad) AS bad, sum(hundredths) AS total,
           list(hundredths ORDER BY hundredths) AS cycles,
           95 * (count(*) - 1) // 100 + 1 AS place, 95 * (count(*) - 1) % 100 AS beyond
    FROM flagged_tests GROUP BY ALL
)
SELECT station_code, station_name, test_type, n AS tested_units, bad::BIGINT AS failed_units,
       ((20000 * good + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS yield_pct,
       ((2 * total + n) // (2 * n) * 0.01)::DECIMAL(8, 2) AS avg_cycle_seconds,
       ((cycles[place] * (100 - beyond) + coalesce(cycles[place + 1], 0) * beyond + 50) // 100
        * 0.01)::DECIMAL(8, 2) AS p95_cycle_seconds
FROM stations JOIN test_stations USING (station_id)
