"""Test dashboard measures, slicers and the extract."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_records, values
from tests.floor import day
from yieldline import Model, Warehouse
from yieldline.plans.dashboard import jobs
from yieldline.plans.dashboard.extract import refresh_extract
from yieldline.plans.dashboard.visuals import evaluate_measures
from yieldline.plans.reports.detail import build_result_detail


@pytest.fixture
def model(spark, floor):
    floor.test(cycle_time_seconds=39.99)
    floor.test(cycle_time_seconds=40, line_id=2, shift_name="Night")
    floor.test("FAIL", cycle_time_seconds=40.01, line_id=3, lot_id=2)
    floor.test("FAIL", product_id=2, line_id=3, failure_mode_id=3, tested_at=day(7))
    return Model.open(spark, floor.save())


@pytest.mark.parametrize(
    ("selections", "kept"),
    [
        ({"plant_code": []}, [1, 2, 3, 4]),
        ({"plant_code": ["NOR"]}, [1, 2]),
        ({"plant_code": ["SOU"], "product_code": ["P1", "P9"]}, [3]),
        ({"shift_name": ["Night"]}, [2]),
        ({"line_code": "L3"}, [3, 4]),
        ({"lot_code": ["LOT2"], "failure_category": ["Joint"]}, [3]),
        ({"test_date": [date(2026, 1, 12)]}, [4]),
    ],
)
def test_slicers(model, selections, kept):
    assert sorted(values(model.sliced(selections).tests, "test_result_id")) == kept


def test_measures_aggregate_over_any_grouping(model):
    dppm = (col("failed_units") * 1e6 / col("tested_units")).alias("dppm")
    group_cols = ["product_family", "test_week"]
    result_df = evaluate_measures(model, group_cols, "cycle_target_attainment", dppm)
    assert sorted(values(result_df)) == [
        ("Metering", 3, 1.0, 1e6),
        ("Power", 2, 2 / 3, 1e6 / 3),
    ]
    assert dict(values(evaluate_measures(model, ["line_name"], "defect_rate"))) == {
        "East": 2 / 3,
        "West": 0,
    }


def test_measures_join_calendar_on_date(spark, floor):
    for timestamp in (
        datetime(2025, 12, 31, 23, 59),
        datetime(2026, 1, 1),
        datetime(2026, 4, 1),
    ):
        floor.test(tested_at=timestamp)
    model_2026 = Model.open(spark, floor.save()).sliced({"calendar_year": [2026]})
    result_df = evaluate_measures(
        model_2026, ["quarter_name", "month_name", "country"], "total_tests"
    )
    assert sorted(values(result_df)) == [
        ("Qtr 1", "January", "Sweden", 1),
        ("Qtr 2", "April", "Sweden", 1),
    ]


def test_kpis_have_zero_counts_and_null_ratios_when_no_rows_match(spark, floor):
    floor.test()
    assert values(jobs.overview_kpis(spark, floor.save(), products=["P2"])) == [
        (0, None, 0, None)
    ]


def test_hotspot_rate_denominator_is_all_tests_for_line_and_station(spark, floor):
    floor.tests(8, of=10)
    floor.tests(0, of=5, line_id=3)
    assert sorted(
        values(jobs.failure_hotspots(spark, floor.save(), plants=["NOR"]))
    ) == [
        ("L1", "S1", "(blank)", 0, 0.0, 0.0),
        ("L1", "S1", "Void", 2, 1.0, 0.2),
    ]


def test_calendar_spans_full_years_and_ignores_iso_years(spark, floor):
    floor.test(tested_at=datetime(2024, 2, 29, 23, 59))
    floor.test(tested_at=datetime(2027, 1, 1))
    calendar_df = jobs.calendar_table(spark, floor.save())
    assert calendar_df.count() == 366 + 3 * 365
    assert sorted(values(calendar_df.filter("total_tests > 0"))) == [
        (date(2024, 2, 29), 2024, 2, "February", 1, "Qtr 1", 29, 1),
        (date(2027, 1, 1), 2027, 1, "January", 1, "Qtr 1", 1, 1),
    ]


def test_extract_renames_columns_and_preserves_values(spark, model, target):
    refresh_extract(Warehouse(spark, target), model)
    extract_df = refresh_extract(Warehouse(spark, target), model)
    assert extract_df.columns[:5] == [
        "Test Result ID",
        "serial_number",
        "Tested At",
        "Test Date",
        "test_year",
    ]
    detail_df = build_result_detail(model)
    assert collect_records(
        extract_df.toDF(*detail_df.columns).orderBy(1)
    ) == collect_records(detail_df.orderBy(1))
