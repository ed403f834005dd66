-- with: flagged_tests
WITH days AS (
    SELECT station_code, test_date, count(*) AS tested_units, avg(bad) AS defect_rate,
           sum(sum(bad)) OVER w / sum(count(*)) OVER w AS center_line
    FROM flagged_tests JOIN test_stations USING (station_id)
    GROUP BY 1, 2 WINDOW w AS (PARTITION BY station_code)
)
SELECT *,
       greatest(center_line - 3 * sqrt(center_line * (1 - center_line) / tested_units), 0)
           AS lower_limit,
       least(center_line + 3 * sqrt(center_line * (1 - center_line) / tested_units), 1)
           AS upper_limit,
       CASE WHEN defect_rate > upper_limit + 1e-14 THEN 'high'
            WHEN defect_rate < lower_limit - 1e-14 THEN 'low' ELSE 'none' END AS signal
FROM days
