"""Tests for the standard reports against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.compare import values
from tests.floor import day
from yieldline import CheckFailed
from yieldline.plans.reports import jobs


def add_failures_by_mode(floor, *counts):
    for mode_id, count in enumerate(counts, 1):
        floor.tests(0, of=count, failure_mode_id=mode_id)


def test_detail_uses_iso_weeks_and_line_id_from_test_result(spark, floor):
    floor.test(tested_at=datetime(2025, 12, 29), line_id=3, cycle_time_seconds=39.5)
    floor.test("FAIL", tested_at=datetime(2027, 1, 1, 23, 59))
    detail_df = jobs.result_detail(spark, floor.save()).orderBy("test_result_id")
    columns = (
        "test_year",
        "test_week",
        "plant_code",
        "cycle_variance_seconds",
        "failure_code",
    )
    assert values(detail_df, *columns) == [
        (2026, 1, "SOU", "-0.50", None),
        (2026, 53, "NOR", "0.00", "A"),
    ]


def test_lines_are_sorted_by_yield_ascending(spark, floor):
    floor.tests(1, of=1)
    floor.tests(23, of=160, line_id=2)
    result = jobs.yield_by_plant_line(spark, floor.save())
    assert values(result, "line_name", "yield_pct") == [
        ("West", "14.38"),
        ("East", "100.00"),
    ]


def test_percentile_is_interpolated_without_floating_point_error(spark, floor):
    for seconds in (10, 20, 30, 40.10):
        floor.test(cycle_time_seconds=seconds)
    result = jobs.station_performance(spark, floor.save())
    assert values(result, "avg_cycle_seconds", "p95_cycle_seconds") == [
        ("25.03", "38.59")
    ]


def test_fleet_yield_is_weighted_by_unit_count(spark, floor):
    for line_id, (passed, total) in enumerate([(90, 100), (8, 10), (1, 2)], 1):
        floor.tests(passed, of=total, line_id=line_id)
    assert values(jobs.lines_below_fleet(spark, floor.save())) == [
        ("L3", 50.0),
        ("L2", 80.0),
    ]


def test_lines_below_fleet_excludes_equal_yield(spark, floor):
    floor.tests(1, of=3)
    floor.tests(7, of=21, line_id=2)
    assert values(jobs.lines_below_fleet(spark, floor.save())) == []


def test_pareto_cutoff_is_inclusive(spark, floor):
    add_failures_by_mode(floor, 5, 3, 1, 1)
    folder = floor.save()
    assert values(
        jobs.pareto_class(spark, folder), "cumulative_failure_pct", "pareto_class"
    ) == [
        ("50.00", "Vital few"),
        ("80.00", "Vital few"),
        ("90.00", "Remaining"),
        ("100.00", "Remaining"),
    ]
    low_cutoff_df = jobs.pareto_class(spark, folder, cutoff_pct=49.99)
    assert set(values(low_cutoff_df, "pareto_class")) == {"Remaining"}


def test_top_failures_keep_ties_and_merge_equal_descriptions(spark, floor):
    add_failures_by_mode(floor, 3, 3, 2, 2, 1, 2)
    assert values(jobs.top_failures_by_line(spark, floor.save())) == [
        ("L1", "Void", 5, 1),
        ("L1", "Lifted lead", 3, 2),
        ("L1", "Leakage", 2, 3),
        ("L1", "No boot", 2, 3),
    ]


def test_daily_change_skips_idle_days_and_subtracts_before_rounding(spark, floor):
    floor.tests(1, of=3, tested_at=day(0))
    floor.tests(2, of=3, tested_at=day(2))
    result = jobs.daily_yield_change(spark, floor.save())
    assert values(result, "yield_pct", "yield_change_pp") == [
        ("33.33", None),
        ("66.67", "33.33"),
    ]


def test_rolling_mean_covers_seven_observations(spark, floor):
    floor.tests(0, of=9)
    for i in range(1, 8):
        floor.test(tested_at=day(3 * i))
    means = values(jobs.rolling_yield(spark, floor.save()), "rolling_7_day_yield_pct")
    assert (means[1], means[6], means[7]) == ("50.00", "85.71", "100.00")


def test_calendar_window_pools_counts_and_fills_missing_dates(spark, floor):
    floor.tests(1, of=1, tested_at=day(0))
    floor.tests(0, of=9, tested_at=day(1))
    floor.tests(1, of=1, tested_at=day(9))
    result = jobs.rolling_calendar_yield(spark, floor.save()).orderBy("test_date")
    assert values(result, "window_yield_pct") == [
        "100.00",
        *["10.00"] * 6,
        "0.00",
        None,
        "100.00",
    ]


def test_worst_weekly_change_includes_increases_and_ties(spark, floor):
    for station_id, weekly_passes in {
        1: (5, 6, 9),
        2: (9, 7, 3, 1, 10, 6),
        3: (2,),
    }.items():
        for week, passed in enumerate(weekly_passes):
            floor.tests(
                passed, of=10, station_id=station_id, tested_at=day(7 * week - 4)
            )
    assert values(jobs.worst_weekly_change(spark, floor.save())) == [
        (date(2026, 1, 12), "S2", "30.00", "-40.00"),
        (date(2026, 2, 2), "S2", "60.00", "-40.00"),
        (date(2026, 1, 5), "S1", "60.00", "10.00"),
    ]


def test_views_are_replaced_and_strict_mode_reports_reconciliation_failures(
    spark, floor
):
    floor.tests(1, of=2)
    assert all(
        values(
            jobs.publish_and_reconcile_views(spark, floor.save(), strict=True), "passed"
        )
    )
    floor.test()
    floor.test(lot_id=99)
    with pytest.raises(CheckFailed, match="v_yield_daily") as exc_info:
        jobs.publish_and_reconcile_views(spark, floor.save(), strict=True)
    assert "v_failure_pareto" not in str(exc_info.value)
    assert values(spark.sql("SELECT tested_units FROM v_station_performance")) == [(3,)]


def test_line_ranking_uses_only_export_data(spark, floor):
    failure = {"outcome_text": " ng", "failure_code": "a"}
    floor.test("FAIL", line_id=3)
    floor.raw(serial_number="RETESTED", **failure)
    floor.raw(serial_number="retested ")
    for line_code, overrides in (
        ("l1", {}),
        ("L3", {}),
        *[("L2", {}), ("L2", failure)] * 2,
    ):
        floor.raw(line_code=line_code, **overrides)
    assert sorted(values(jobs.rank_lines_from_export(spark, floor.save()))) == [
        ("L1", "NOR", 2, 1, "50.00", 1),
        ("L2", "NOR", 4, 2, "50.00", 1),
        ("L3", "SOU", 1, 1, "100.00", 3),
    ]


def test_rolled_throughput_yield_requires_all_three_test_types_per_week(spark, floor):
    floor.tests(1, of=2)
    floor.tests(3, of=4, station_id=2)
    floor.test(station_id=3, tested_at=day(6, 15, 59))
    floor.test(station_id=3, tested_at=day(6, 16))
    assert sorted(values(jobs.rolled_throughput_yield(spark, floor.save()))) == [
        ("P1", date(2026, 1, 5), 7, 0.5, 0.75, 1, 0.375),
        ("P1", date(2026, 1, 12), 1, None, None, 1, None),
    ]
