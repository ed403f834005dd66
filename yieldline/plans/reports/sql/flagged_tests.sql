-- Tests with their day, their week, whole-number cycle time and 0/1 outcome flags.
-- The statements that build on it round a/b to whole hundredths as (2a + b) // 2b.
SELECT *, tested_at::DATE AS test_date,
       tested_at::DATE - (isodow(tested_at) - 1)::INT AS week_start,
       (cycle_time_seconds * 100)::HUGEINT AS hundredths,
       if(outcome = 'PASS', 1, 0) AS good, if(outcome = 'FAIL', 1, 0) AS bad
FROM test_results
