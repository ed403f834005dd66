"""Test process control jobs against handwritten cases and brute-force references."""

from collections import defaultdict
from fractions import Fraction
from math import ceil, sqrt
from random import Random
from statistics import mean, pvariance

import pytest

from tests.compare import values
from tests.floor import day
from yieldline import schema
from yieldline.plans.process import jobs


def test_day_exactly_on_control_limit_does_not_signal(spark, floor):
    floor.test("FAIL", tested_at=day(0))
    floor.tests(9, of=9, tested_at=day(1))
    floor.tests(0, of=20, station_id=2, tested_at=day(0))
    floor.tests(20, of=20, station_id=2, tested_at=day(1))
    chart = jobs.yield_control_chart(spark, floor.save()).orderBy(
        "station_code", "test_date"
    )
    assert values(chart, "signal") == ["none", "none", "high", "low"]


def test_day_on_center_line_ends_run(spark, floor):
    for i, failures in enumerate([3, 3, 2, 3, 3, 3, 0, 0, 1]):
        floor.tests(4 - failures, of=4, tested_at=day(2 * i))
    assert sorted(values(jobs.control_chart_runs(spark, floor.save(), min_days=3))) == [
        ("S1", day(0).date(), day(2).date(), 2, 0.75, 0.5, False),
        ("S1", day(6).date(), day(10).date(), 3, 0.75, 0.5, True),
    ]


def test_gauges_are_compared_only_on_shared_products(spark, floor):
    floor.add(schema.STATIONS, (4, "S4", "Second camera", "AOI"))
    floor.test(measurement_value=5)
    floor.test(measurement_value=5.25, station_id=4)
    floor.test(measurement_value=4.5, station_id=4, product_id=2)
    floor.test(measurement_value=4.5, station_id=2)
    result = jobs.station_gauge_bias(spark, floor.save())
    assert dict(values(result, "station_code", "bias")) == {"S1": -0.25, "S4": 0.25}


def test_capability_with_one_sided_limit_or_zero_variance(spark, floor):
    for value in (4, 5, 6):
        floor.test(measurement_value=value, lower_spec_limit=None, upper_spec_limit=2)
        floor.test(measurement_value=0.1, station_id=2, lower_spec_limit=0)
    result = jobs.process_capability(spark, floor.save()).orderBy("station_code")
    assert values(result, "stddev_value", "pp", "ppk", "out_of_spec_units") == [
        (1, None, -1, 3),
        (0, None, None, 0),
    ]


def test_outliers_are_strictly_more_than_five_mads_from_median(spark, floor):
    for seconds in [39.9] * 4 + [40] * 2 + [40.1] * 3 + [40.5, 40.51, 39.49]:
        floor.test(cycle_time_seconds=seconds)
    result = jobs.cycle_time_outliers(spark, floor.save())
    assert sorted(
        values(result, "cycle_time_seconds", "median_seconds", "mad_seconds")
    ) == [
        ("39.49", 40, 0.1),
        ("40.51", 40, 0.1),
    ]


def test_failure_run_ends_only_on_pass_at_same_station(spark, floor):
    for i, outcome_code in enumerate("FFPFFFPFFFF"):
        outcome = "FAIL" if outcome_code == "F" else "PASS"
        floor.test(outcome, tested_at=day(i // 2), lot_id=1 + i % 3)
    floor.test(station_id=2, tested_at=day(4, hours=1))
    runs = jobs.consecutive_failure_runs(spark, floor.save())
    columns = "first_test_id", "last_test_id", "run_length", "lots_affected"
    assert sorted(values(runs, *columns)) == [(4, 6, 3, 3), (8, 11, 4, 3)]


def test_suspect_pass_window_bounds_are_inclusive(spark, floor):
    floor.test("FAIL", tested_at=day(0, minutes=-60))
    floor.test("FAIL", tested_at=day(0, minutes=60))
    suspect_id = floor.test(tested_at=day(0))
    floor.test(tested_at=day(0, minutes=0.001))
    floor.test(tested_at=day(0), station_id=2)
    suspects = jobs.suspect_passes(spark, floor.save())
    columns = "test_result_id", "nearby_tests", "nearby_failures"
    assert values(suspects, *columns) == [(suspect_id, 4, 2)]


@pytest.mark.parametrize(("minutes", "min_share"), [(3, 0.3), (25, 0.2), (60, 0.15)])
def test_pruning_low_failure_periods_preserves_all_suspects(
    spark, floor, minutes, min_share
):
    rng = Random(minutes)
    minute_offsets = [rng.randrange(1500) for _ in range(600)]
    tests = [
        (offset, rng.random() < (0.4 if offset % 400 < 50 else 0.04))
        for offset in minute_offsets
    ]
    expected = []
    for offset, is_failure in tests:
        test_id = floor.test(
            "FAIL" if is_failure else "PASS", tested_at=day(0, minutes=offset)
        )
        window = [
            failed
            for other_offset, failed in tests
            if abs(other_offset - offset) <= minutes
        ]
        if not is_failure and sum(window) >= max(
            2, Fraction(str(min_share)) * len(window)
        ):
            expected.append((test_id, len(window), sum(window)))
    suspects = jobs.suspect_passes(
        spark, floor.save(), minutes=minutes, min_share=min_share
    )
    columns = "test_result_id", "nearby_tests", "nearby_failures"
    assert expected and sorted(values(suspects, *columns)) == expected


def reference_sigma_clip(cycle_times):
    retained, iterations = [Fraction(str(seconds)) for seconds in cycle_times], 0
    while True:
        center, variance = mean(retained), pvariance(retained)
        inliers = [
            seconds for seconds in retained if (seconds - center) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(retained):
            stddev = sqrt(variance)
            return (
                len(cycle_times),
                len(retained),
                iterations,
                center,
                stddev,
                center + 3 * stddev,
            )
        retained, iterations = inliers, iterations + 1


def test_clipped_limits_match_reference_sigma_clip(spark, floor):
    rng = Random(4)
    groups = [
        [round(rng.gauss(40, 2), 2) for _ in range(300)]
        + [0.01, 70, 900, 7000, 999999.99],
        [40] * 30 + [40 + 3**power for power in range(12)],
        [0.1] * 9 + [0.4],
        [0.1] * 10 + [0.4],
        [33.33],
    ]
    for station_id, cycle_times in enumerate(groups):
        for seconds in cycle_times:
            floor.test(station_id=station_id, cycle_time_seconds=seconds)
        floor.test("FAIL", station_id=station_id, cycle_time_seconds=41)
    result = sorted(values(jobs.clipped_cycle_limits(spark, floor.save())))
    assert [row[2:] for row in result] == [
        pytest.approx(reference_sigma_clip(g)) for g in groups
    ]


def test_approx_percentiles_are_within_rank_error_bound(spark, floor):
    rng = Random(5)
    times_by_period = defaultdict(list)
    for i in range(24_000):
        week = min(i, 2)
        seconds = round(rng.lognormvariate(4, 1), 2) + 1
        floor.test(tested_at=day(7 * week + i % 7), cycle_time_seconds=f"{seconds:.2f}")
        for period in (str(day(7 * week).date()), "(all)"):
            times_by_period[period].append(float(f"{seconds:.2f}"))
    result = values(jobs.approx_cycle_percentiles(spark, floor.save()))
    assert {row[1]: row[2] for row in result} == {
        key: len(v) for key, v in times_by_period.items()
    }
    for _, period, n, *estimates in result:
        cycle_times = sorted(times_by_period[period])
        for fraction, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(int((fraction - 0.001) * n), 1)
            max_rank = ceil((fraction + 0.001) * n)
            assert (
                cycle_times[min_rank - 1]
                <= float(estimate)
                <= cycle_times[max_rank - 1]
            )


def test_percentiles_interpolate_and_roll_up_across_stations(spark, floor):
    for seconds in (20, 40, 40, 140):
        floor.test(cycle_time_seconds=seconds)
    floor.test("FAIL", cycle_time_seconds=10, station_id=2)
    rows = sorted(values(jobs.cycle_target_calibration(spark, floor.save())))
    assert [row[:4] for row in rows] == [
        ("P1", station, units, "40.00")
        for station, units in (("(all)", 5), ("S1", 4), ("S2", 1))
    ]
    assert [row[4:] for row in rows] == [
        pytest.approx((0.8, 40, 120, 136, 1)),
        pytest.approx((0.75, 40, 125, 137, 1)),
        pytest.approx((1, 10, 10, 10, 0.25)),
    ]


def test_cycle_bands_start_at_exact_fractions_of_target(spark, floor):
    for seconds in (1, 23.99, 24, 39.99, 40, 43.99, 80):
        floor.test(cycle_time_seconds=seconds)
    floor.test("FAIL", cycle_time_seconds=900)
    assert sorted(values(jobs.slow_cycle_defect_rate(spark, floor.save()))) == [
        ("S1", 5, 2, 0, 0, 0.25),
        ("S1", 6, 1, 0, 0, 0.125),
        ("S1", 9, 1, 0, 0, 0.125),
        ("S1", 10, 2, 0, 0, 0.25),
        ("S1", 20, 2, 1, 0.5, 0.25),
    ]


def test_drift_smoothing_uses_only_passes_with_valid_spec_limits(spark, floor):
    for days, measurement in ((0, 4.75), (0, 5.25), (1, 5.5), (30, 4.5)):
        floor.test(tested_at=day(days), measurement_value=measurement)
    floor.test("FAIL", measurement_value=9)
    floor.test(tested_at=day(2), lower_spec_limit=5.5)
    drift = jobs.measurement_drift(spark, floor.save()).orderBy("test_date")
    assert values(drift, "measured_units", "mean_position") == [
        (2, 0.5),
        (1, 1),
        (1, 0),
    ]
    assert values(drift, "smoothed_position") == pytest.approx([0.5, 0.6, 0.48])


def test_utilization_splits_at_midnight_and_fills_idle_days(spark, floor):
    floor.test(tested_at=day(0), cycle_time_seconds=60)
    floor.test(tested_at=day(0, minutes=1), cycle_time_seconds=60)
    floor.test(tested_at=day(0, 15, 59), cycle_time_seconds=64.32)
    floor.tests(1, of=2, tested_at=day(3), cycle_time_seconds=7200)
    floor.test(tested_at=day(3, 1), cycle_time_seconds=15 * 3600)
    rows = sorted(values(jobs.station_utilization(spark, floor.save())))
    assert [row[:2] for row in rows] == [
        ("S1", day(offset).date()) for offset in range(4)
    ]
    assert [tuple(map(float, row[2:])) for row in rows] == [
        (3, 180, 86_220, 0, 1, 0.21),
        (0, 4.32, 86_395.68, 0, 1, 0.01),
        (0, 0, 86_400, 0, 0, 0),
        (3, 57_600, 28_800, 7_200, 3, 66.67),
    ]
