WITH trimmed AS (
    SELECT raw_id, trim(COLUMNS(* EXCLUDE (raw_id, loaded_at)), ' '),
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number_form,
           '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS time_form
    FROM raw_test_results
), typed AS (
    SELECT *,
           if(source_row_number SIMILAR TO '[+-]?\d+',
              TRY_CAST(source_row_number AS BIGINT), NULL) AS row_no,
           if(tested_at_text SIMILAR TO time_form,
              TRY_CAST(tested_at_text AS TIMESTAMP), NULL) AS tested_at,
           if(cycle_time_seconds_text SIMILAR TO number_form,
              TRY_CAST(cycle_time_seconds_text AS DECIMAL(8, 2)), NULL) AS cycle_time_seconds,
           if(measurement_value_text SIMILAR TO number_form,
              TRY_CAST(measurement_value_text AS DECIMAL(12, 4)), NULL) AS measurement_value,
           if(lower_spec_limit_text SIMILAR TO number_form,
              TRY_CAST(lower_spec_limit_text AS DECIMAL(12, 4)), NULL) AS lower_spec_limit,
           if(upper_spec_limit_text SIMILAR TO number_form,
              TRY_CAST(upper_spec_limit_text AS DECIMAL(12, 4)), NULL) AS upper_spec_limit
    FROM trimmed
)
SELECT raw_id, row_no AS source_row_number,
       upper(COLUMNS('^(serial_number|(lot|line|product|station)_code)$')),
       MAP {'DAY': 'Day', 'EVENING': 'Evening', 'NIGHT': 'Night'}[upper(shift_name)] AS shift_name,
       tested_at,
       CASE WHEN upper(outcome_text) IN ('PASS', 'OK') THEN 'PASS'
            WHEN upper(outcome_text) IN ('FAIL', 'NG') THEN 'FAIL' END AS outcome,
       upper(nullif(failure_code, '')) AS failure_code,
       cycle_time_seconds, measurement_value, lower_spec_limit, upper_spec_limit,
       upper(operator_code) AS operator_code,
       coalesce(typed.source_row_number <> '' AND row_no IS NULL
             OR tested_at_text <> '' AND tested_at IS NULL
             OR cycle_time_seconds_text <> '' AND cycle_time_seconds IS NULL
             OR measurement_value_text <> '' AND measurement_value IS NULL
             OR lower_spec_limit_text <> '' AND lower_spec_limit IS NULL
             OR upper_spec_limit_text <> '' AND upper_spec_limit IS NULL, false) AS malformed
FROM typed
