-- with: csv_records
SELECT row_number() OVER (ORDER BY file_name, line_no) AS raw_id, file_name,
       f[1] AS source_row_number, f[2] AS serial_number, f[3] AS lot_code, f[4] AS line_code,
       f[5] AS product_code, f[6] AS station_code, f[7] AS shift_name, f[8] AS tested_at_text,
       f[9] AS outcome_text, f[10] AS failure_code, f[11] AS cycle_time_seconds_text,
       f[12] AS measurement_value_text, f[13] AS lower_spec_limit_text,
       f[14] AS upper_spec_limit_text, f[15] AS operator_code,
       f IS NULL AS malformed_record, if(f IS NULL, line_text, NULL) AS raw_line
FROM (SELECT *, if(len(fields) = 15, fields, NULL) AS f FROM csv_records WHERE archive = 'export')
