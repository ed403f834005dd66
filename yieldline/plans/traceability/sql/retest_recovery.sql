-- with: unit_attempts
SELECT product_code, count(*) AS units, count(*) FILTER (len(outcomes) > 1) AS retested_units,
       count(*) FILTER (outcomes[1] = 'PASS') AS first_pass_units,
       count(*) FILTER (outcomes[1] = 'FAIL' AND outcomes[-1] = 'PASS') AS recovered_units,
       count(*) FILTER (outcomes[-1] = 'PASS') AS final_pass_units,
       ((20000 * final_pass_units + units) // (2 * units) * 0.01)::DECIMAL(5, 2) AS final_yield_pct
FROM (SELECT list(outcome ORDER BY tested_at, raw_id) AS outcomes,
             first(product_code ORDER BY tested_at, raw_id) AS product_code
      FROM unit_attempts GROUP BY serial_number)
SEMI JOIN products USING (product_code)
GROUP BY product_code
