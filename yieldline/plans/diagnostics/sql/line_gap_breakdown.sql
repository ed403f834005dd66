-- with: segmented_tests
WITH ends AS (
    SELECT plant_id, first(line_code ORDER BY yield, line_code) AS weak_line,
           last(line_code ORDER BY yield, line_code) AS strong_line
    FROM (SELECT plant_id, line_code, sum(good) / count(*) AS yield
          FROM segmented_tests GROUP BY ALL)
    GROUP BY plant_id HAVING count(*) > 1
), sides AS (
    SELECT plant_code, dimension, segment, weak_line, strong_line,
           count(*) FILTER (line_code = weak_line) AS weak_units,
           count(*) FILTER (line_code = strong_line) AS strong_units,
           sum(good) FILTER (line_code = strong_line) * weak_units
               - sum(good) FILTER (line_code = weak_line) * strong_units AS rise,
           nullif(weak_units * strong_units, 0) AS base
    FROM segmented_tests JOIN ends USING (plant_id) JOIN plants USING (plant_id)
    WHERE dimension <> 'line' AND line_code IN (weak_line, strong_line)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (rise, base),
       (sign(rise) * ((20000 * abs(rise) + base) // (2 * base)) * 0.01)::DECIMAL(5, 2) AS gap_pp
FROM sides
