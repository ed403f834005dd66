-- with: row_faults
SELECT raw_id AS test_result_id, * EXCLUDE (
           raw_id, lot_code, line_code, product_code, station_code, failure_code, malformed, faults)
FROM row_faults
WHERE faults = ''
QUALIFY raw_id = min(raw_id) OVER (PARTITION BY source_row_number)
