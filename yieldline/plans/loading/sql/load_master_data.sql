-- with: csv_records
WITH trimmed AS (
    SELECT file_name, list_transform(fields, lambda x: trim(coalesce(x, ''), ' ')) AS f
    FROM csv_records WHERE archive = 'master'
), filled AS (
    SELECT *, upper(f[1]) AS code FROM trimmed WHERE NOT list_contains(f, '')
), sound (dimension, code, field_2, field_3, field_4) AS (
    SELECT 'plants', code, f[2], f[3], f[4] FROM filled
    WHERE file_name = 'plants.csv' AND len(f) = 4 AND length(code) <= 10
      AND length(f[2]) <= 100 AND length(f[3]) <= 60 AND length(f[4]) <= 60
    UNION
    SELECT 'lines', code, upper(f[2]), f[3], NULL FROM filled
    WHERE file_name = 'lines.csv' AND len(f) = 3 AND length(code) <= 20
      AND length(f[2]) <= 10 AND length(f[3]) <= 100
    UNION
    SELECT 'products', code, f[2], f[3], TRY_CAST(f[4] AS DECIMAL(8, 2))::VARCHAR FROM filled
    WHERE file_name = 'products.csv' AND len(f) = 4 AND length(code) <= 30
      AND length(f[2]) <= 120 AND length(f[3]) <= 60 AND TRY_CAST(f[4] AS DECIMAL(8, 2)) > 0
    UNION
    SELECT 'stations', code, f[2], upper(f[3]), NULL FROM filled
    WHERE file_name = 'stations.csv' AND len(f) = 3 AND length(code) <= 20
      AND length(f[2]) <= 120 AND upper(f[3]) IN ('AOI', 'ICT', 'FCT')
    UNION
    SELECT 'failure_modes', code, f[2], f[3], NULL FROM filled
    WHERE file_name = 'failure_modes.csv' AND len(f) = 3 AND length(code) <= 30
      AND length(f[2]) <= 60 AND length(f[3]) <= 160
), unambiguous AS (
    SELECT * FROM sound QUALIFY count(*) OVER (PARTITION BY dimension, code) = 1
)
SELECT dimension, code, row_number() OVER (PARTITION BY dimension ORDER BY code) AS entry_id,
       field_2, field_3, field_4
FROM unambiguous
WHERE dimension <> 'lines' OR field_2 IN (SELECT code FROM unambiguous WHERE dimension = 'plants')
