-- with: parse_results
SELECT previous + 1 AS first_missing, source_row_number - 1 AS last_missing
FROM (SELECT source_row_number, lag(source_row_number) OVER (ORDER BY source_row_number) AS previous
      FROM parse_results)
WHERE source_row_number::HUGEINT - previous > 1
