-- with: targeted_tests
SELECT coalesce(plant_code, '(all)') AS plant_selection,
       CASE 0 WHEN grouping(described) THEN 'by_mode' WHEN grouping(category) THEN 'by_category'
              ELSE 'kpis' END AS visual,
       coalesce(described, category, '(all)') AS label,
       sum(bad)::BIGINT AS failed_units, avg(bad) AS defect_rate,
       avg(on_target) AS cycle_target_attainment
FROM (SELECT *, coalesce(failure_description, '(blank)') AS described,
             coalesce(failure_category, '(blank)') AS category
      FROM targeted_tests JOIN production_lines USING (line_id) JOIN plants USING (plant_id)
      LEFT JOIN failure_modes USING (failure_mode_id))
GROUP BY ROLLUP (plant_code), GROUPING SETS ((), described, category)
HAVING count(*) > 0
