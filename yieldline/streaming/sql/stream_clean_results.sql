-- with: parse_results, clean_results
SELECT raw_id, serial_number,
       if(raw_id IN (SELECT test_result_id FROM clean_results), 'fact', 'quarantine') AS destination
FROM parse_results
