-- with: merged_detail
SELECT selection, line_code, station_code, count(pass_count) AS tested_units,
       sum(fail_count)::BIGINT AS failed_units,
       ((20000 * sum(pass_count) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
           AS first_pass_yield_pct
FROM merged_detail
JOIN (VALUES ('(all)', '-infinity', 'infinity'), ('month', '2026-03-01', '2026-03-31'),
             ('week', '2025-12-29', '2026-01-04'), ('range', '2026-03-25', '2026-04-07')
) AS periods (selection, since, until) ON test_date BETWEEN since::DATE AND until::DATE
GROUP BY ALL
