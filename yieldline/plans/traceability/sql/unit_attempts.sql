-- with: parse_results
-- Each test of a unit once, under the first row that reported it.
SELECT *
FROM parse_results
WHERE serial_number <> '' AND tested_at IS NOT NULL AND outcome IS NOT NULL
QUALIFY raw_id = min(raw_id) OVER (PARTITION BY serial_number, tested_at, outcome)
