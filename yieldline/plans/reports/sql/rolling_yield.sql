-- with: line_days
WITH recent AS (
    SELECT *, list((good * 1000000000000000000000000000000 + n - 1) // n)
                  OVER (PARTITION BY line_code ORDER BY test_date ROWS 6 PRECEDING) AS yields
    FROM line_days
)
SELECT test_date, line_code,
       ((20000 * good + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS daily_yield_pct,
       ((list_sum(yields) // len(yields) // 10000000000000000000000000 + 5) // 10
        * 0.01)::DECIMAL(5, 2) AS rolling_7_day_yield_pct
FROM recent
