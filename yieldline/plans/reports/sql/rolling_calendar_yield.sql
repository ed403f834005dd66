-- with: line_days
WITH axis AS (
    SELECT line_code,
           unnest(generate_series(min(test_date), max(test_date), INTERVAL 1 DAY))::DATE
               AS test_date
    FROM line_days GROUP BY line_code
)
SELECT axis.line_code, axis.test_date,
       coalesce(sum(n) FILTER (d.test_date = axis.test_date), 0)::BIGINT AS tested_units,
       coalesce(sum(n), 0)::BIGINT AS window_units,
       ((20000 * sum(good) + sum(n)) // (2 * sum(n)) * 0.01)::DECIMAL(5, 2) AS window_yield_pct
FROM axis LEFT JOIN line_days AS d
  ON d.line_code = axis.line_code AND axis.test_date - d.test_date BETWEEN 0 AND 6
GROUP BY ALL
