-- with: stage_raw_results, load_master_data
-- The loads of lots and results, run on the delivery's tables in place of the stored ones.
WITH production_lines AS (
    SELECT entry_id AS line_id, code AS line_code FROM load_master_data WHERE dimension = 'lines'
), products AS (
    SELECT entry_id AS product_id, code AS product_code
    FROM load_master_data WHERE dimension = 'products'
), test_stations AS (
    SELECT entry_id AS station_id, code AS station_code
    FROM load_master_data WHERE dimension = 'stations'
), failure_modes AS (
    SELECT entry_id AS failure_mode_id, code AS failure_code
    FROM load_master_data WHERE dimension = 'failure_modes'
), raw_test_results AS (
    SELECT * EXCLUDE (file_name, malformed_record, raw_line), NULL AS loaded_at
    FROM stage_raw_results
), production_lots AS (
    {{load_lots}}
), tests AS (
    {{clean_results}}
)
SELECT (SELECT count(*) FROM raw_test_results) AS raw_rows,
       count(*) AS clean_rows,
       (SELECT count(*) FROM raw_test_results) - count(*) AS rejected_rows,
       count(*) FILTER (outcome = 'PASS') AS passed_units,
       count(*) FILTER (outcome = 'FAIL') AS failed_units,
       (SELECT count(*) FROM production_lots) AS lot_rows,
       count(DISTINCT (tested_at::DATE, line_id, product_id)) AS daily_summary_rows
FROM tests
