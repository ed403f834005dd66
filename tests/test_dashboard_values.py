"""Test every dashboard dataset against hand-calculated values for a small factory fixture."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.compare import values
from tests.floor import FactoryDataBuilder
from yieldline import Model
from yieldline.plans.dashboard import jobs
from yieldline.plans.dashboard.visuals import evaluate_measures

EVE = datetime(2025, 12, 31, 23, 59, 59)
NEW_YEAR = datetime(2026, 1, 1)
ALL = "(all)"

# Target cycle time is 40s for product 1 and 60s for product 2. Failure modes 1 and 6 are both "Void".
COLUMNS = "product_id line_id station_id shift_name tested_at cycle_time_seconds failure_mode_id"
TESTS = [
    (1, 1, 1, "Day", EVE, 30, None),
    (1, 1, 2, "Day", NEW_YEAR, 40, 1),
    (1, 3, 2, "Night", NEW_YEAR, 40.01, 6),
    (1, 3, 1, "Night", NEW_YEAR, 49.99, None),
    (2, 3, 3, "Day", EVE, 90, 3),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    builder = FactoryDataBuilder(tmp_path_factory.mktemp("dashboard"))
    for row in TESTS:
        record = dict(zip(COLUMNS.split(), row))
        if record["product_id"] == 2:
            record |= {"lot_id": 2, "measurement_value": None, "lower_spec_limit": None}
        if record["cycle_time_seconds"] == 40:
            record |= {"measurement_value": 5.6, "lower_spec_limit": None}
        builder.test("FAIL" if record["failure_mode_id"] else "PASS", **record)
    return builder.save()


@pytest.mark.parametrize(
    ("job", "selection", "rows_in_order"),
    [
        (jobs.overview_kpis, [], [(5, 0.4, 3, 50)]),
        (jobs.overview_kpis, ["P1"], [(4, 0.5, 2, 40)]),
        (jobs.daily_yield_trend, [], [(EVE.date(), 0.5), (date(2026, 1, 1), 1 / 3)]),
        (jobs.daily_yield_trend, ["P2"], [(EVE.date(), 0)]),
        (jobs.yield_by_line, ["P1", "P2"], [("L1", 0.5), ("L3", 1 / 3)]),
        (jobs.failures_by_station, [], [("S2", 2), ("S3", 1), ("S1", 0)]),
        (jobs.failures_by_station, ["P2"], [("S3", 1)]),
        (jobs.failure_kpis, [], [(3, 0.6, 0.4)]),
        (jobs.failure_kpis, ["SOU"], [(2, 2 / 3, 0)]),
        (jobs.failures_by_mode, [], [("Void", 2), ("Leakage", 1), ("(blank)", 0)]),
        (jobs.failures_by_mode, ["SOU"], [("Leakage", 1), ("Void", 1), ("(blank)", 0)]),
        (
            jobs.failures_by_category,
            ["SOU"],
            [("Electrical", 1), ("Fixture", 1), ("(blank)", 0)],
        ),
    ],
)
def test_visual_returns_expected_rows_for_selection(
    spark, folder, job, selection, rows_in_order
):
    assert values(job(spark, folder, selection)) == rows_in_order


def test_cycle_time_equal_to_target_counts_as_attained(spark, folder):
    assert sorted(values(jobs.shift_performance(spark, folder, ["P1"]))) == [
        ("Day", 0.5, 1),
        ("Night", 0.5, 0),
    ]


def test_yield_overview_page(spark, folder):
    page = {row[:3]: row[3:] for row in values(jobs.yield_overview_page(spark, folder))}
    assert len(page) == 10 + 9 + 5
    assert page[ALL, "kpis", ALL] == (5, 3, 0.4, 0.6, 50, 0.4)
    assert page[ALL, "daily_trend", "2025-12-31"] == (2, 1, 0.5, 0.5, 60, 0.5)
    assert page[ALL, "by_line", "L3"] == (3, 2, 1 / 3, 2 / 3, 60, 0)
    assert page["P1", "by_shift", "Day"] == (2, 1, 0.5, 0.5, 35, 1)
    assert page["P2", "by_station", "S3"] == (1, 1, 0, 1, 90, 0)


def test_failure_analysis_page(spark, folder):
    page = {
        row[:3]: row[3:] for row in values(jobs.failure_analysis_page(spark, folder))
    }
    assert len(page) == 8 + 5 + 7
    assert page[ALL, "by_mode", "Void"] == (2, 1, 0.5)
    assert page[ALL, "by_category", "(blank)"] == (0, 0, 0.5)
    assert page["NOR", "kpis", ALL] == (1, 0.5, 1)


def test_cube_aggregates_source_rows_instead_of_averaging_cells(spark, folder):
    cube = {row[:4]: row[4:] for row in values(jobs.measure_cube(spark, folder))}
    assert sum(measures[0] for measures in cube.values()) == 16 * len(TESTS)
    assert cube[ALL, ALL, ALL, ALL] == (5, 2, 3, 0.4, 0.6, 50, 0.4)
    assert cube["SOU", "P1", ALL, "Night"] == (2, 1, 1, 0.5, 0.5, 45, 0)
    assert ("NOR", "P2", ALL, ALL) not in cube


def test_date_hierarchy_uses_calendar_year(spark, folder):
    rollup_df = jobs.date_hierarchy_rollup(spark, folder)
    assert sorted(
        values(rollup_df, "period", "drill_level", "total_tests", "first_pass_yield")
    ) == [
        (ALL, "total", 5, 0.4),
        ("2025", "year", 2, 0.5),
        ("2025 Qtr 4", "quarter", 2, 0.5),
        ("2025-12", "month", 2, 0.5),
        ("2025-12-31", "day", 2, 0.5),
        ("2026", "year", 3, 1 / 3),
        ("2026 Qtr 1", "quarter", 3, 1 / 3),
        ("2026-01", "month", 3, 1 / 3),
        ("2026-01-01", "day", 3, 1 / 3),
    ]


def test_slicer_values_include_only_codes_with_test_results(spark, floor):
    floor.tests(1, of=2, line_id=3)
    floor.test(line_id=9, product_id=2)
    options = sorted(values(jobs.slicer_values(spark, floor.save())))
    assert options == [("plant", "SOU"), ("product", "P1")]


def test_column_totals_skip_nulls(spark, folder):
    assert sorted(values(jobs.column_totals(spark, folder))) == [
        ("LOT1", 4, 2, 2, "160.00", "160.00", "0.00", "20.6000", "13.5000", "22.0000"),
        ("LOT2", 1, 0, 1, "90.00", "60.00", "30.00", None, None, "5.5000"),
    ]


def test_custom_measures_combine_with_built_in_measures(spark, folder):
    assert sorted(
        values(jobs.evaluate_custom_measures(spark, folder, by=["product_family"]))
    ) == [
        ("Metering", 1, 0, "90.00", 1, 30, 90, None),
        ("Power", 4, 0.5, "49.99", 1, 0.005, 40.005, 0.25),
    ]


def test_arbitrary_aggregates_support_detail_groupings_and_slicers(spark, folder):
    doubled = (2 * col("tested_units")).alias("doubled")
    measures = F.max("cycle_time_seconds"), doubled, count("*"), "defect_rate"
    slicers = {"fail_count": [1], "test_type": ["ICT"]}
    result_df = evaluate_measures(
        Model.open(spark, folder), ["pass_count"], *measures, slicers=slicers
    )
    assert result_df.columns[1:3] == ["max(cycle_time_seconds)", "doubled"]
    assert values(result_df) == [(0, "40.01", 4, 2, 1)]


def test_planned_lot_line_does_not_shadow_test_result_line(spark, folder):
    result_df = evaluate_measures(
        Model.open(spark, folder), ["lot_code", "line_id"], "total_tests"
    )
    assert sorted(values(result_df)) == [("LOT1", 1, 2), ("LOT1", 3, 2), ("LOT2", 3, 1)]
