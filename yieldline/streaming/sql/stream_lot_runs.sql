-- with: flagged_tests
WITH paused AS (
    SELECT *, tested_at > lag(tested_at) OVER (PARTITION BY lot_id ORDER BY tested_at)
                          + INTERVAL 4 HOURS AS after_pause
    FROM flagged_tests
)
SELECT lot_id, min(tested_at) AS started_at, max(tested_at) AS ended_at, count(*) AS tested_units,
       sum(bad)::BIGINT AS failed_units
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY lot_id ORDER BY tested_at) AS run
      FROM paused)
GROUP BY lot_id, run
