-- with: result_detail
SELECT plant_code, product_family, test_type, count(*) AS total_tests,
       avg(pass_count) AS first_pass_yield, max(cycle_time_seconds) AS max_cycle_seconds,
       count(DISTINCT lot_code) AS distinct_lots,
       median(cycle_variance_seconds::DOUBLE) AS median_variance_seconds,
       avg(cycle_time_seconds) FILTER (outcome = 'FAIL') AS failed_cycle_seconds,
       avg(if(measurement_value < lower_spec_limit OR measurement_value > upper_spec_limit, 1, 0))
           FILTER (measurement_value IS NOT NULL
                   AND coalesce(lower_spec_limit, upper_spec_limit) IS NOT NULL)
           AS out_of_spec_share
FROM result_detail
GROUP BY ALL
