-- with: unit_attempts
SELECT serial_number, min(raw_id) AS arrived_raw_id,
       first(tested_at ORDER BY raw_id) AS arrived_tested_at,
       first(outcome ORDER BY raw_id) AS arrived_outcome,
       first(raw_id ORDER BY tested_at, raw_id) AS earliest_raw_id,
       min(tested_at) AS earliest_tested_at,
       first(outcome ORDER BY tested_at, raw_id) AS earliest_outcome,
       arrived_outcome <> earliest_outcome AS outcome_differs
FROM unit_attempts
GROUP BY serial_number
HAVING arrived_raw_id <> earliest_raw_id
