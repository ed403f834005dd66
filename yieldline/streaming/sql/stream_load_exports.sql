-- with: stage_raw_results, upsert_lots
-- One batch load of all files, against the lots that the delivery's plan leaves.
WITH production_lots AS (
    SELECT * FROM upsert_lots
), raw_test_results AS (
    SELECT * EXCLUDE (file_name, malformed_record, raw_line), NULL AS loaded_at
    FROM stage_raw_results
), test_results AS (
    {{clean_results}}
), newest AS (
    SELECT tested_at::DATE AS test_date, line_code, product_code, max(test_result_id) AS last_raw_id
    FROM test_results JOIN production_lines USING (line_id) JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT * FROM ({{yield_daily}}) JOIN newest USING (test_date, line_code, product_code)
