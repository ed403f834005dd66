-- with: quarantine_results
WITH dated AS (
    SELECT raw_id, make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
           count(*) OVER (PARTITION BY load_date) AS raw_rows
    FROM raw_test_results
)
SELECT load_date, reason, count(*) AS rejected_rows, raw_rows,
       ((20000 * count(*) + raw_rows) // (2 * raw_rows) * 0.01)::DECIMAL(5, 2) AS reject_pct
FROM dated
JOIN (SELECT raw_id, unnest(split(rejection_reason, ',')) AS reason FROM quarantine_results)
USING (raw_id)
GROUP BY load_date, reason, raw_rows
