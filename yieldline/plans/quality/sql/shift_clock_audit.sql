SELECT line_code, shift_name, clock_shift, count(*) AS tested_units,
       count(*) FILTER (outcome = 'FAIL') AS failed_units,
       count(*) / sum(count(*)) OVER (PARTITION BY line_code, shift_name) AS share_of_shift,
       shift_name = clock_shift AS agrees
FROM (SELECT *, ['Night', 'Day', 'Evening', 'Night'][(hour(tested_at) + 1) // 8 + 1] AS clock_shift
      FROM test_results JOIN production_lines USING (line_id))
GROUP BY 1, 2, 3
