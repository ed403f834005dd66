-- with: flagged_tests
SELECT *, aoi_yield * ict_yield * fct_yield AS rolled_yield
FROM (SELECT product_code, week_start, count(*) AS tested_units,
             avg(good) FILTER (test_type = 'AOI') AS aoi_yield,
             avg(good) FILTER (test_type = 'ICT') AS ict_yield,
             avg(good) FILTER (test_type = 'FCT') AS fct_yield
      FROM flagged_tests JOIN products USING (product_id) JOIN test_stations USING (station_id)
      GROUP BY ALL)
