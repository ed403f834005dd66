-- with: load_master_data
WITH kept (dimension, code, entry_id, field_2, field_3, field_4) AS (
    SELECT 'plants', plant_code, plant_id, plant_name, country, timezone_name FROM plants
    UNION ALL
    SELECT 'lines', line_code, line_id, plant_code, line_name, NULL
    FROM production_lines LEFT JOIN plants USING (plant_id)
    UNION ALL
    SELECT 'products', product_code, product_id, product_name, product_family,
           target_cycle_seconds::VARCHAR
    FROM products
    UNION ALL
    SELECT 'stations', station_code, station_id, station_name, test_type, NULL FROM test_stations
    UNION ALL
    SELECT 'failure_modes', failure_code, failure_mode_id, failure_category, failure_description,
           NULL
    FROM failure_modes
)
SELECT dimension, code,
       coalesce(kept.entry_id,
                coalesce(max(kept.entry_id) OVER (PARTITION BY dimension), 0)
                + row_number() OVER (PARTITION BY dimension, kept.entry_id ORDER BY code))
           AS entry_id,
       coalesce(loaded.field_2, kept.field_2) AS field_2,
       coalesce(loaded.field_3, kept.field_3) AS field_3,
       coalesce(loaded.field_4, kept.field_4) AS field_4,
       CASE WHEN kept.entry_id IS NULL THEN 'inserted'
            WHEN loaded.entry_id IS NULL THEN 'retained'
            WHEN [kept.field_2, kept.field_3, kept.field_4]
                 IS DISTINCT FROM [loaded.field_2, loaded.field_3, loaded.field_4] THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM kept FULL JOIN load_master_data AS loaded USING (dimension, code)
