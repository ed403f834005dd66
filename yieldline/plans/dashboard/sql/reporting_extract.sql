-- with: result_detail
SELECT source_column,
       CASE WHEN source_column SIMILAR TO 'serial_number|test_year|test_week|.*_spec_limit'
                THEN source_column
            WHEN source_column = 'test_result_id' THEN 'Test Result ID'
            WHEN source_column = 'shift_name' THEN 'Shift'
            ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN split(source_column, '_')], ' ')
       END AS display_name,
       row_count, row_count - filled AS null_count
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM result_detail)
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME source_column VALUE filled)
