-- with: segmented_tests
SELECT dimension, segment, count(*) AS tested_units,
       ((20000 * sum(good) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS yield_pct
FROM segmented_tests
GROUP BY dimension, segment
QUALIFY rank() OVER (PARTITION BY dimension ORDER BY sum(good) / count(*)) = 1
