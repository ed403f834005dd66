-- with: clean_results
SELECT *,
       ((20000 * passed_units + tested_units) // (2 * tested_units) * 0.01)::DECIMAL(5, 2)
           AS yield_pct,
       (rank() OVER (ORDER BY passed_units / tested_units))::INT AS worst_rank
FROM (SELECT line_code, plant_code, count(*) AS tested_units,
             count(*) FILTER (outcome = 'PASS') AS passed_units
      FROM clean_results JOIN production_lines USING (line_id) JOIN plants USING (plant_id)
      GROUP BY ALL)
