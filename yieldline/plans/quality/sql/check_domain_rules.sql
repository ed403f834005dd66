-- with: row_faults
SELECT *, violations = 0 AS passed
FROM (SELECT unnest(['shift', 'outcome', 'cycle_time', 'spec_limits', 'outcome_mode'])
                 AS check_name,
             count(*) AS checked_rows,
             unnest([count(*) FILTER (contains(faults, 'invalid_shift')),
                     count(*) FILTER (contains(faults, 'invalid_outcome')),
                     count(*) FILTER (contains(faults, 'invalid_cycle_time')),
                     count(*) FILTER (contains(faults, 'inverted_spec_limits')),
                     count(*) FILTER (contains(faults, 'outcome_mode_mismatch'))]) AS violations
      FROM row_faults
      UNION ALL
      SELECT 'test_type', count(*), count(*) FILTER (test_type NOT IN ('AOI', 'ICT', 'FCT'))
      FROM test_stations
      UNION ALL
      SELECT 'target_cycle', count(*), count(*) FILTER (target_cycle_seconds <= 0) FROM products)
