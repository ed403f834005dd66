-- with: flagged_tests
WITH leaders AS (
    SELECT lot_id, first(failure_code ORDER BY n DESC, failure_code) AS top_failure_code
    FROM (SELECT lot_id, failure_code, count(*) AS n
          FROM flagged_tests JOIN failure_modes USING (failure_mode_id) WHERE bad = 1 GROUP BY ALL)
    GROUP BY lot_id
)
SELECT lot_code, product_code, n AS tested_units,
       ((20000 * good + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS yield_pct,
       (rank() OVER (PARTITION BY product_code ORDER BY good / n))::INT AS yield_rank,
       top_failure_code
FROM (SELECT lot_id, count(*) AS n, sum(good) AS good FROM flagged_tests GROUP BY ALL)
JOIN production_lots USING (lot_id) JOIN products USING (product_id)
LEFT JOIN leaders USING (lot_id)
WHERE n >= 20
QUALIFY yield_rank <= 3
