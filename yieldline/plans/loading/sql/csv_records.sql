-- The archived lines that are records, split into fields with their quoting removed.
SELECT archive, file_name, line_no, line_text,
       list_transform(
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
           lambda field: nullif(
               CASE WHEN starts_with(field, '"')
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    ELSE field END, '')) AS fields
FROM (SELECT 'export' AS archive, * FROM export_csv_lines
      UNION ALL
      SELECT 'master', * FROM master_csv_lines)
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
