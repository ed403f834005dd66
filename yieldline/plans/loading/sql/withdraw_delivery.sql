-- with: parse_results, clean_results
WITH remaining AS (
    SELECT * FROM raw_test_results
    WHERE make_timestamp(epoch_us(loaded_at))::DATE NOT BETWEEN '2026-05-11' AND '2026-05-17'
), cleaned_again AS (
    WITH raw_test_results AS (SELECT * FROM remaining) SELECT * FROM ({{clean_results}})
)
SELECT raw_id, serial_number,
       if(raw_id IN (SELECT test_result_id FROM clean_results), 'fact', 'quarantine')
           AS place_before,
       CASE WHEN raw_id NOT IN (SELECT raw_id FROM remaining) THEN 'withdrawn'
            WHEN raw_id IN (SELECT test_result_id FROM cleaned_again) THEN 'fact'
            ELSE 'quarantine' END AS place_after
FROM parse_results
WHERE place_before <> place_after
