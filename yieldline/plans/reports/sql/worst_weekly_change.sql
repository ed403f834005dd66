-- with: flagged_tests
WITH steps AS (
    SELECT week_start, station_code, count(*) AS n, sum(good) AS passes,
           sum(good) * lag(count(*)) OVER w - lag(sum(good)) OVER w * count(*) AS rise,
           count(*) * lag(count(*)) OVER w AS base
    FROM flagged_tests JOIN test_stations USING (station_id)
    GROUP BY week_start, station_code
    WINDOW w AS (PARTITION BY station_code ORDER BY week_start)
)
SELECT week_start, station_code,
       ((20000 * passes + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS yield_pct,
       (sign(rise) * ((20000 * abs(rise) + base) // (2 * base)) * 0.01)::DECIMAL(5, 2)
           AS wow_change_pp
FROM steps
WHERE rise IS NOT NULL AND NOT EXISTS (
    FROM steps AS other
    WHERE other.station_code = steps.station_code
      AND other.rise * steps.base < steps.rise * other.base)
