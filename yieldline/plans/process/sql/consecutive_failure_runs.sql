-- with: flagged_tests
SELECT first(test_result_id ORDER BY tested_at, test_result_id) AS first_test_id, station_code,
       last(test_result_id ORDER BY tested_at, test_result_id) AS last_test_id,
       min(tested_at) AS started_at, max(tested_at) AS ended_at, count(*) AS run_length,
       count(DISTINCT lot_id) AS lots_affected
FROM (SELECT *, sum(good) OVER (PARTITION BY station_id ORDER BY tested_at, test_result_id) AS run
      FROM flagged_tests JOIN test_stations USING (station_id))
WHERE bad = 1
GROUP BY station_code, run
HAVING count(*) >= 3
