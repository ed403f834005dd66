-- with: stage_raw_results
SELECT file_name, count(*) AS record_count, count(raw_line) AS malformed_records,
       count(serial_number) AS serial_records
FROM stage_raw_results
GROUP BY ALL
