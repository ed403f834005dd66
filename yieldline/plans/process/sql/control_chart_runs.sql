-- with: yield_control_chart
SELECT station_code, min(test_date) AS start_date, max(test_date) AS end_date, count(*) AS run_days,
       sum(defect_rate * tested_units) / sum(tested_units) AS defect_rate, center_line,
       count(*) >= 8 AS sustained
FROM (SELECT *, (SELECT max(test_date) FROM yield_control_chart AS other
                 WHERE other.station_code = own.station_code AND other.test_date < own.test_date
                   AND other.defect_rate <= other.center_line) AS last_good_day
      FROM yield_control_chart AS own
      WHERE defect_rate > center_line)
GROUP BY station_code, center_line, last_good_day
