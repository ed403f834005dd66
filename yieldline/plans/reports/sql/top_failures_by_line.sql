-- with: flagged_tests
SELECT line_code, failure_description, sum(bad)::BIGINT AS failure_count,
       (rank() OVER (PARTITION BY line_code ORDER BY sum(bad) DESC))::INT AS failure_rank
FROM flagged_tests JOIN production_lines USING (line_id) JOIN failure_modes USING (failure_mode_id)
GROUP BY 1, 2
HAVING sum(bad) > 0
QUALIFY failure_rank <= 3
