-- with: flagged_tests
WITH modes AS (
    SELECT failure_modes.* EXCLUDE (failure_mode_id), count(*) AS n
    FROM flagged_tests JOIN failure_modes USING (failure_mode_id) WHERE bad = 1 GROUP BY ALL
), totals AS (
    SELECT *, (SELECT sum(n) FROM modes) AS total,
           (SELECT sum(n) FROM modes AS other
            WHERE other.n > modes.n
               OR other.n = modes.n AND other.failure_code <= modes.failure_code) AS so_far
    FROM modes
)
SELECT * EXCLUDE (n, total, so_far), n AS failure_count,
       ((20000 * n + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS failure_pct,
       ((20000 * so_far + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS cumulative_failure_pct
FROM totals
