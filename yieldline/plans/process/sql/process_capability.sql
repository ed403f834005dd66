SELECT product_code, station_code, lower_spec_limit, upper_spec_limit, count(*) AS measured_units,
       avg(measurement_value) AS mean_value, stddev_samp(measurement_value) AS stddev_value,
       (upper_spec_limit - lower_spec_limit) / (6 * nullif(stddev_value, 0)) AS pp,
       least(upper_spec_limit - mean_value, mean_value - lower_spec_limit)
           / (3 * nullif(stddev_value, 0)) AS ppk,
       count(*) FILTER (measurement_value NOT BETWEEN lower_spec_limit AND upper_spec_limit)
           AS out_of_spec_units
FROM test_results JOIN products USING (product_id) JOIN test_stations USING (station_id)
WHERE measurement_value IS NOT NULL AND coalesce(lower_spec_limit, upper_spec_limit) IS NOT NULL
GROUP BY 1, 2, 3, 4
