-- with: targeted_tests
SELECT coalesce(failure_category, '(blank)') AS failure_category,
       sum(bad)::BIGINT AS failed_units
FROM targeted_tests LEFT JOIN failure_modes USING (failure_mode_id)
GROUP BY ALL
