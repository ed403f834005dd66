-- with: parse_results
SELECT serial_number, count(*) AS estimated_rows
FROM parse_results
WHERE serial_number <> ''
GROUP BY serial_number
QUALIFY 500 * count(*) > sum(count(*)) OVER ()
