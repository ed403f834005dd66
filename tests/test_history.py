"""Jobs on a loaded warehouse avoid reading or shuffling historical data they do not need."""

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, collect_records, values
from tests.floor import day, write_sample_delivery
from yieldline import Model, Warehouse, schema
from yieldline.functions.dates import with_date_columns
from yieldline.functions.periods import DAY_COLUMNS, days_between
from yieldline.plans.loading import incremental, used_keys
from yieldline.plans.loading import jobs as loading
from yieldline.plans.loading.incremental import merge_export
from yieldline.plans.loading.refresh import refresh_model
from yieldline.plans.reports import jobs as reports
from yieldline.plans.reports.yields import yield_daily
from yieldline.sources.scratch import materialize
from yieldline.streaming import jobs as streams


def corrupt_partition(target, month):
    """Corrupt a month partition's Parquet files so that any job that reads them fails."""
    paths = list(Path(target).glob(f"*/*/month={month}/*.parquet"))
    assert paths
    for path in paths:
        path.write_bytes(b"damaged")


def test_merge_and_sliced_reports_prune_partitions(
    spark, capsys, tmp_path, floor, target
):
    def merge():
        warehouse = Warehouse(spark, target)
        source = Warehouse(spark, floor.save())
        merge_export(warehouse, source.read(schema.RAW_RESULTS), Model(warehouse.read))
        warehouse.publish()

    refresh_model(spark, write_sample_delivery(tmp_path / "delivery"), target)
    floor.raw(tested_at_text="2026-02-28 23:59:59.999999")
    merge()
    corrupt_partition(target, "2026-01")
    floor.raw(tested_at_text="2026-02-23 00:00:00")
    floor.raw(tested_at_text="2026-02-23 00:00:00", serial_number="N1")
    merge()

    assert Warehouse(spark, target).statistics(schema.TESTS)["rows"] == 4
    line_model = Model.open(spark, target).sliced({"line_code": ["L1"]})
    for slicers in (
        {"month_name": "February"},
        {"calendar_year": [2026], "month_no": [2]},
        {"test_year": [2026], "test_week": [9]},
        {"test_date": days_between("2026-02-23", "2026-02-28")},
    ):
        assert values(yield_daily(line_model.sliced(slicers)), "tested_units") == [1, 1]
    line_model.sliced({"calendar_year": [2026], "month_no": [2]}).tests.explain(
        "formatted"
    )
    assert "GreaterThanOrEqual(tested_at,2026-02-01" in capsys.readouterr().out


def test_partition_pruning_calendar_matches_spark_date_columns(spark):
    dates_df = spark.range(1_200).selectExpr("DATE '2023-12-20' + int(id) AS tested_at")
    for row in collect_records(with_date_columns(dates_df, DAY_COLUMNS)):
        tested_at = row.pop("tested_at")
        assert row == {
            name: extract(tested_at) for name, extract in DAY_COLUMNS.items()
        }


def test_result_is_counted_in_every_matching_period(spark, floor):
    floor.test(tested_at=day(-8, 15, 59))
    floor.test("FAIL", tested_at=day(-7, -8))
    for timestamp in (
        "2026-03-25 00:00:00",
        "2026-04-07 23:59:59",
        "2026-04-08 00:00:00",
    ):
        floor.raw(tested_at_text=timestamp)
    report = reports.load_and_report_periods(spark, floor.save())
    assert sorted(
        values(report, "selection", "tested_units", "first_pass_yield_pct")
    ) == [
        ("(all)", 5, "80.00"),
        ("month", 1, "100.00"),
        ("range", 2, "100.00"),
        ("week", 1, "0.00"),
    ]


def test_key_lookup_avoids_shuffling_stored_keys_and_deduplicates_hot_key(
    spark, capsys, configure, monkeypatch, floor, target
):
    def capture_plan_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    floor.test(serial_number="NOREAD")
    floor.tests(50, of=50)
    warehouse = Warehouse(spark, target)
    warehouse.replace({schema.TESTS: Model.open(spark, floor.save()).tests})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(used_keys, "MAX_BROADCAST_BYTES", 80)
    monkeypatch.setattr(used_keys, "materialize", capture_plan_and_materialize)

    plans = []
    batch_df = spark.range(5_000).selectExpr(
        "'NOREAD' serial_number", "51 + id % 2 source_row_number"
    )
    existing = used_keys.look_up_used_keys(warehouse, batch_df)
    assert (values(existing.serials), values(existing.row_numbers)) == (
        [("NOREAD",)],
        [(51,)],
    )
    lookup_plans = [plan for plan in plans if "kept" in plan]
    assert len(lookup_plans) > 1 and not any(
        "hashpartitioning" in plan for plan in lookup_plans
    )


@pytest.mark.parametrize(
    "stream", [streams.stream_lot_runs, streams.stream_unrecovered_failures]
)
def test_micro_batch_skips_unrelated_partitions(spark, floor, target, stream):
    for days in (0, 70):
        floor.test(tested_at=day(days))
        for hours, outcome in enumerate(("FAIL", "PASS")):
            floor.raw(
                serial_number="U",
                tested_at_text=str(day(days, hours)),
                outcome_text=outcome,
            )
        result = stream(spark, floor.save(), target=target, batches=1)
        corrupt_partition(target, "2026-01")
    assert any("month=2026-03" in path for path in result.inputFiles())


def test_streaming_extends_lot_run_started_months_earlier(spark, floor, target):
    options = {"target": target, "batches": 1, "max_pause_hours": 48}
    for day_offsets in (range(0, 80, 2), [80]):
        for offset in day_offsets:
            floor.test(tested_at=day(offset))
        runs = streams.stream_lot_runs(spark, floor.save(), **options)
    assert values(runs) == [(1, day(0), day(80), 41, 0)]


def test_shared_views_reflect_merges_and_dimension_updates_across_sessions(
    spark, floor, target
):
    for seconds in (10, 20, 30):
        floor.test(cycle_time_seconds=seconds)
    floor.raw(cycle_time_seconds_text="40.10", outcome_text="NG", failure_code="A")
    totals = reports.publish_live_views(spark, floor.save(), target)
    assert sorted(
        values(totals.filter("view_name IN ('v_failure_pareto', 'v_yield_daily')"))
    ) == [
        ("after", "v_failure_pareto", "A", 1, 1, 1),
        ("after", "v_yield_daily", "L1", 1, 4, 1),
        ("before", "v_yield_daily", "L1", 1, 3, 0),
    ]

    reader_session = spark.newSession()
    floor.file(schema.MASTER_LINES, "stations.csv", "header", "S1,Renamed,AOI")
    loading.upsert_master_data(spark, floor.save(), target)
    stations = reader_session.sql(
        "SELECT station_name, p95_cycle_seconds FROM v_station_performance"
    )
    assert values(stations) == [("Renamed", "38.59")]
    for view, report in (
        ("v_test_detail", reports.result_detail),
        ("v_yield_daily", reports.yield_daily),
        ("v_station_performance", reports.station_performance),
        ("v_failure_pareto", reports.failure_pareto),
    ):
        actual_df = reader_session.table(view)
        expected_df = report(spark, target)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_late_results_update_streamed_daily_yield(spark, floor):
    floor.test(cycle_time_seconds=0.01)
    floor.test(tested_at=day(0, 16))
    floor.test("FAIL", cycle_time_seconds=0.02, tested_at=day(0, 15, 59))
    floor.test(line_id=9)
    assert sorted(
        values(streams.stream_yield_daily(spark, floor.save(), batches=2))
    ) == [
        (date(2026, 1, 5), "NOR", "L1", "P1", 2, 1, 1, "50.00", "0.02"),
        (date(2026, 1, 6), "NOR", "L1", "P1", 1, 1, 0, "100.00", "40.00"),
    ]


def test_shared_views_reflect_merge_too_large_to_broadcast(
    spark, floor, target, large_batches
):
    floor.test(serial_number="OLD")
    for serial in ("OLD", "NEW", "NEW"):
        floor.raw(serial_number=serial)
    totals = reports.publish_live_views(spark, floor.save(), target, "large_merge")
    detail = totals.filter("view_name = 'v_test_detail'")
    assert sorted(values(detail, "stage", "units")) == [("after", 2), ("before", 1)]


def test_period_report_includes_merge_too_large_to_broadcast(
    spark, floor, large_batches
):
    floor.test()
    floor.raw(tested_at_text="2026-03-02 08:00:00", source_row_number="1")
    floor.raw(tested_at_text="2026-03-02 09:00:00")
    report = reports.load_and_report_periods(spark, floor.save())
    assert sorted(values(report, "selection", "tested_units")) == [
        ("(all)", 2),
        ("month", 1),
    ]


def test_merge_too_large_to_broadcast_rejects_existing_keys(
    spark, floor, target, large_batches
):
    floor.test(serial_number="OLD")
    floor.raw(serial_number=" old ")
    floor.raw(source_row_number="+01")
    floor.raw(serial_number=None, source_row_number=None)
    floor.raw(serial_number="1")
    merged_df = loading.merge_new_results(spark, floor.save(), target)
    assert dict(values(merged_df, "serial_number", "origin")) == {
        "OLD": "stored",
        "1": "inserted",
    }
    rejects = Warehouse(spark, target).read(schema.REJECTS)
    assert sorted(values(rejects, "raw_id", "rejection_reason")) == [
        (1, "already_stored_serial"),
        (2, "already_stored_row_number"),
        (3, "missing_required"),
    ]


def test_large_batch_uses_shuffle_join_for_key_lookup(
    spark, capsys, floor, target, large_batches
):
    floor.tests(5, of=5)
    warehouse = Warehouse(spark, target)
    warehouse.replace({schema.TESTS: Model.open(spark, floor.save()).tests})
    batch_df = spark.range(4, 50).selectExpr(
        "concat('U', id) serial_number", "id source_row_number"
    )
    existing = used_keys.look_up_used_keys(warehouse, batch_df)
    for keys_df in (existing.serials, existing.row_numbers):
        matched_df = batch_df.join(keys_df, keys_df.columns, "left_semi").select(
            *batch_df.columns
        )
        assert sorted(matched_df.collect()) == [("U4", 4), ("U5", 5)]
        matched_df.explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_merge_materializes_full_rows_once_and_deduplicates_on_keys(
    spark, monkeypatch, floor, target
):
    def capture_columns_and_materialize(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    floor.tests(3, of=3)
    floor.raw(serial_number="U1", source_row_number="1")
    floor.raw(serial_number="U2")
    floor.raw(source_row_number="3")
    floor.raw(serial_number="NEW", source_row_number="7")
    floor.raw(serial_number="NEW")
    floor.raw(source_row_number="7")
    materialized_columns = []
    monkeypatch.setattr(incremental, "materialize", capture_columns_and_materialize)
    merged_df = loading.merge_new_results(spark, floor.save(), target)
    assert values(merged_df.filter("origin = 'inserted'"), "serial_number") == ["NEW"]
    rejects = Warehouse(spark, target).read(schema.REJECTS)
    assert sorted(values(rejects, "raw_id", "rejection_reason")) == [
        (1, "already_stored_row_number,already_stored_serial"),
        (2, "already_stored_serial"),
        (3, "already_stored_row_number"),
        (5, "duplicate_serial"),
        (6, "duplicate_row_number"),
    ]
    assert sum("tested_at" in columns for columns in materialized_columns) == 1
