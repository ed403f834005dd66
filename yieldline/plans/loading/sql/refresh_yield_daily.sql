-- with: merge_new_results
-- The daily summary, computed afresh over the merged tests.
WITH test_results AS (
    SELECT * FROM merge_new_results
), recomputed AS (
    {{yield_daily}}
), added AS (
    SELECT tested_at::DATE AS test_date, line_code, product_code,
           count(*) FILTER (origin = 'inserted') AS added_units
    FROM test_results JOIN production_lines USING (line_id) JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT * FROM recomputed JOIN added USING (test_date, line_code, product_code)
