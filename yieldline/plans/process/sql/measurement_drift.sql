-- with: flagged_tests
WITH days AS (
    SELECT station_code, test_date, count(*) AS measured_units,
           avg((measurement_value - lower_spec_limit)::DOUBLE
               / (upper_spec_limit - lower_spec_limit)::DOUBLE) AS mean_position
    FROM flagged_tests JOIN test_stations USING (station_id)
    WHERE good = 1 AND measurement_value IS NOT NULL AND lower_spec_limit < upper_spec_limit
    GROUP BY ALL
)
SELECT *, list_reduce(list(mean_position) OVER (PARTITION BY station_code ORDER BY test_date),
                      lambda so_far, today: 0.8 * so_far + 0.2 * today) AS smoothed_position
FROM days
