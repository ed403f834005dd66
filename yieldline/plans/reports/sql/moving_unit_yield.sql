-- with: flagged_tests
SELECT test_result_id, line_id, row_number() OVER w AS line_position,
       count(*) OVER w AS window_units, (sum(good) OVER w)::BIGINT AS window_passes,
       avg(good) OVER w AS moving_yield
FROM flagged_tests
WINDOW w AS (PARTITION BY line_id ORDER BY tested_at, test_result_id ROWS 199 PRECEDING)
