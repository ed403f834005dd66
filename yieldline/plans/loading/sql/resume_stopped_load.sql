-- with: clean_results
SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
       count(test_result_id) AS clean_rows,
       count(*) - count(test_result_id) AS rejected_rows,
       count(*) FILTER (outcome = 'FAIL') AS failed_units
FROM raw_test_results LEFT JOIN clean_results ON test_result_id = raw_id
GROUP BY ALL
