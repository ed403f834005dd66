-- with: parse_results
SELECT key_name, key_value, count(*) AS row_count
FROM (SELECT 'serial_number' AS key_name, serial_number AS key_value FROM parse_results
      UNION ALL SELECT 'source_row_number', source_row_number::VARCHAR FROM parse_results
      UNION ALL SELECT 'lot_code', upper(trim(lot_code, ' ')) FROM staged_lots)
GROUP BY ALL
HAVING count(key_value) > 1
