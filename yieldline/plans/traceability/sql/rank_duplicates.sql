-- with: parse_results
SELECT raw_id, serial_number, count(*) OVER (unit ORDER BY raw_id) AS duplicate_rank,
       min(raw_id) OVER unit AS first_raw_id, count(*) OVER unit AS serial_rows
FROM parse_results
WINDOW unit AS (PARTITION BY serial_number)
