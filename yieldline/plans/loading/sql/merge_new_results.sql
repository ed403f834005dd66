-- with: clean_results
SELECT *, 'stored' AS origin FROM test_results
UNION ALL BY NAME
SELECT * REPLACE (
           test_result_id + greatest(0, (SELECT max(test_result_id) FROM test_results) + 1
                                        - (SELECT min(raw_id) FROM raw_test_results))
           AS test_result_id),
       'inserted' AS origin
FROM clean_results
WHERE serial_number NOT IN (SELECT serial_number FROM test_results)
  AND source_row_number NOT IN (SELECT source_row_number FROM test_results)
