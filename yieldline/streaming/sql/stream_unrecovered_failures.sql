-- with: unit_attempts
SELECT failure.serial_number, failure.tested_at AS failed_at, min(pass.tested_at) AS recovered_at,
       count(pass.tested_at) > 0 AS recovered
FROM unit_attempts AS failure
LEFT JOIN unit_attempts AS pass
  ON pass.serial_number = failure.serial_number AND pass.outcome = 'PASS'
 AND pass.tested_at > failure.tested_at AND pass.tested_at <= failure.tested_at + INTERVAL 24 HOURS
WHERE failure.outcome = 'FAIL'
GROUP BY 1, 2
