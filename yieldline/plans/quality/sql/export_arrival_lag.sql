-- with: parse_results
-- A clock time is read with the offset of the day before, unless only the new offset explains it.
WITH offsets AS (
    SELECT p.line_code, tested_at, timezone_name AS zone_name, loaded_at,
           timezone(timezone_name, tested_at - INTERVAL 24 HOURS) + INTERVAL 24 HOURS AS by_old,
           timezone(timezone_name, tested_at) AS by_new
    FROM parse_results AS p
    JOIN production_lines USING (line_code) JOIN plants USING (plant_id)
    JOIN raw_test_results USING (raw_id)
    WHERE tested_at IS NOT NULL AND timezone_name IN (SELECT name FROM pg_timezone_names())
), lags AS (
    SELECT line_code,
           epoch_us(loaded_at)
               - epoch_us(if(timezone(zone_name, by_old) = tested_at, by_old, by_new)) AS micros
    FROM offsets
)
SELECT line_code, count(*) AS row_count, count(*) FILTER (micros > 86400e6) AS late_rows,
       median(micros) / 1e6 AS median_lag_seconds, max(micros) / 1e6 AS max_lag_seconds
FROM lags
GROUP BY ALL
