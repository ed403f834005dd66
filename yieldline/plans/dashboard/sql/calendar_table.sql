WITH dates AS (
    SELECT unnest(generate_series(make_date(year(min(tested_at)), 1, 1),
                                  make_date(year(max(tested_at)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS d
    FROM test_results
)
SELECT d AS calendar_date, year(d)::INT AS calendar_year, month(d)::INT AS month_no,
       monthname(d) AS month_name, quarter(d)::INT AS quarter_no,
       'Qtr ' || quarter(d) AS quarter_name, day(d)::INT AS day_no,
       (SELECT count(*) FROM test_results WHERE tested_at::DATE = d) AS total_tests
FROM dates
