WITH readings AS (
    SELECT station_code, test_type, product_id, count(*) AS n,
           sum((measurement_value - lower_spec_limit)::DOUBLE
               / (upper_spec_limit - lower_spec_limit)::DOUBLE) AS total
    FROM test_results JOIN test_stations USING (station_id)
    WHERE outcome = 'PASS' AND measurement_value IS NOT NULL AND lower_spec_limit < upper_spec_limit
    GROUP BY ALL
), gaps AS (
    SELECT own.station_code, test_type, product_id, own.n,
           own.total / own.n - sum(peer.total) / sum(peer.n) AS gap
    FROM readings AS own JOIN readings AS peer USING (test_type, product_id)
    WHERE peer.station_code <> own.station_code
    GROUP BY 1, 2, 3, 4, own.total
)
SELECT station_code, test_type, count(*) AS compared_products, sum(n)::BIGINT AS measured_units,
       sum(n * gap) / sum(n) AS bias
FROM gaps
GROUP BY ALL
