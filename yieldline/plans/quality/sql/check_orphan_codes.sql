WITH used AS (
    SELECT 'raw_test_results' AS source_table, column_name, upper(trim(code, ' ')) AS code
    FROM raw_test_results
    UNPIVOT (code FOR column_name
             IN (lot_code, line_code, product_code, station_code, failure_code))
    UNION ALL
    SELECT 'staged_lots', column_name, upper(trim(code, ' '))
    FROM staged_lots UNPIVOT (code FOR column_name IN (line_code, product_code))
), known (column_name, code) AS (
    SELECT 'lot_code', lot_code FROM production_lots
    UNION ALL SELECT 'line_code', line_code FROM production_lines
    UNION ALL SELECT 'product_code', product_code FROM products
    UNION ALL SELECT 'station_code', station_code FROM test_stations
    UNION ALL SELECT 'failure_code', failure_code FROM failure_modes
)
SELECT *, count(*) AS row_count
FROM used ANTI JOIN known USING (column_name, code)
WHERE code <> ''
GROUP BY ALL
