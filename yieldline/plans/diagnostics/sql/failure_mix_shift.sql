-- with: yield_before_after
WITH modes AS (
    SELECT station_code, failure_code,
           count(*) FILTER (tested_at < '2026-02-25') AS failures_before,
           count(*) FILTER (tested_at >= '2026-02-25') AS failures_after,
           failures_after * max(units_before) - failures_before * max(units_after) AS rise,
           max(units_before * units_after) AS base
    FROM test_results
    JOIN test_stations USING (station_id) JOIN failure_modes USING (failure_mode_id)
    JOIN yield_before_after USING (station_code)
    WHERE outcome = 'FAIL' AND change_pp IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (rise, base),
       (sign(rise) * ((20000 * abs(rise) + base) // (2 * base)) * 0.01)::DECIMAL(5, 2)
           AS rate_change_pp,
       (rank() OVER (PARTITION BY station_code ORDER BY rise DESC))::INT AS driver_rank
FROM modes
