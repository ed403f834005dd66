WITH lengths AS (
    SELECT column_name, length(trim(content, ' ')) AS size,
           CASE WHEN column_name IN ('serial_number', 'product_code', 'failure_code') THEN 30
                WHEN column_name IN ('line_code', 'station_code', 'operator_code') THEN 20
                WHEN column_name = 'lot_code' THEN 40
                WHEN column_name = 'shift_name' THEN 12 END AS allowed
    FROM (SELECT * EXCLUDE (raw_id, loaded_at) FROM raw_test_results)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(size) AS null_rows, count(*) FILTER (size = 0) AS blank_rows,
       count(*) FILTER (size > allowed) AS too_long_rows, max(size)::INT AS max_length,
       too_long_rows = 0
           AND (null_rows = 0 OR column_name SIMILAR TO 'failure_code|measurement.*|.*_limit_text')
           AS passed
FROM lengths
GROUP BY column_name
