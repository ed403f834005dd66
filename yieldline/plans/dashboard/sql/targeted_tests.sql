-- with: flagged_tests
SELECT *, if(cycle_time_seconds <= target_cycle_seconds, 1, 0) AS on_target
FROM flagged_tests JOIN products USING (product_id)
