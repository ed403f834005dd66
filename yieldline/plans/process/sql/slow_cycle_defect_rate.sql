-- with: targeted_tests
SELECT station_code,
       least(greatest(10 * hundredths // (target_cycle_seconds * 100)::BIGINT, 5), 20)::INT
           AS cycle_band,
       count(*) AS tested_units, sum(bad)::BIGINT AS failed_units, avg(bad) AS defect_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY station_code) AS share_of_station
FROM targeted_tests JOIN test_stations USING (station_id)
WHERE target_cycle_seconds > 0
GROUP BY 1, 2
