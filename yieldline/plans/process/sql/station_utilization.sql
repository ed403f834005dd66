WITH runs AS (
    SELECT station_code, epoch_us(tested_at) AS since,
           since + (cycle_time_seconds * 1000000)::BIGINT AS until
    FROM test_results JOIN test_stations USING (station_id) WHERE cycle_time_seconds > 0
), pieces AS (
    SELECT *,
           unnest(range(make_timestamp(since)::DATE, make_timestamp(until), INTERVAL 1 DAY)) AS day
    FROM runs
), events AS (
    SELECT station_code, day, greatest(since, epoch_us(day)) AS moment, 1 AS step,
           since >= epoch_us(day) AS starts FROM pieces
    UNION ALL
    SELECT station_code, day, least(until, epoch_us(day + INTERVAL 1 DAY)), -1, false FROM pieces
    UNION ALL
    SELECT station_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)), NULL, 0, false
    FROM pieces GROUP BY station_code
), swept AS (
    SELECT *, sum(step) OVER so_far AS running, lead(moment) OVER so_far - moment AS lasts
    FROM events WINDOW so_far AS (PARTITION BY station_code, day ORDER BY moment)
), days AS (
    SELECT station_code, day::DATE AS work_date, count(*) FILTER (starts) AS started_tests,
           sum(if(running > 0, lasts, 0)) AS busy, sum(if(running > 1, lasts, 0)) AS shared,
           max(running)::BIGINT AS peak_tests
    FROM swept GROUP BY ALL
)
SELECT * EXCLUDE (busy, shared), (busy * 0.000001)::DECIMAL(11, 6) AS busy_seconds,
       (86400 - busy_seconds)::DECIMAL(11, 6) AS idle_seconds,
       (shared * 0.000001)::DECIMAL(11, 6) AS overlap_seconds,
       ((busy + 4320000) // 8640000 * 0.01)::DECIMAL(5, 2) AS utilization_pct
FROM days
