-- with: flagged_tests
WITH centred AS (
    SELECT *, count(*) OVER w AS n, median(hundredths::DOUBLE) OVER w AS middle
    FROM flagged_tests WINDOW w AS (PARTITION BY product_id, station_id)
), spread AS (
    SELECT *, median(abs(hundredths - middle)) OVER (PARTITION BY product_id, station_id) AS usual
    FROM centred
)
SELECT test_result_id, product_id, station_id, cycle_time_seconds,
       middle / 100 AS median_seconds, usual / 100 AS mad_seconds
FROM spread
WHERE n >= 10 AND usual > 0 AND abs(hundredths - middle) > 5 * usual
