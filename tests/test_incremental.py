"""Correctness and idempotency tests for merges, upserts and quarantine replays."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.awkward import build_edge_case_dataset
from tests.compare import assert_same_rows, collect_records, values
from tests.floor import INGESTED_AT, day
from yieldline import CheckFailed, Model, Warehouse, schema
from yieldline.plans.loading import jobs
from yieldline.plans.loading.incremental import latest_model
from yieldline.plans.loading.summary import DAILY_SUMMARY
from yieldline.plans.reports.yields import yield_daily
from yieldline.streaming.ingest import load_exports

NEW_YEAR = date(2026, 1, 1)


def read_rejection_reasons(spark, target):
    rejects = Warehouse(spark, target).read(schema.REJECTS)
    return sorted(values(rejects, "raw_id", "rejection_reason"))


def test_merge_preserves_existing_first_passes_and_is_idempotent(spark, floor, target):
    floor.test("FAIL", serial_number="OLD", source_row_number=50)
    floor.test()
    floor.raw(serial_number="NEW")
    floor.raw(serial_number=" old", tested_at_text="2020-01-01 00:00:00")
    floor.raw(source_row_number="50")
    floor.raw(serial_number="NEW")
    source_dir = floor.save()
    original_files = {path: path.read_bytes() for path in Path(source_dir).iterdir()}

    for _ in range(2):
        merged_df = jobs.merge_new_results(spark, source_dir, target)
        assert sorted(
            values(merged_df, "test_result_id", "serial_number", "outcome", "origin")
        ) == [
            (1, "OLD", "FAIL", "stored"),
            (2, "U2", "PASS", "stored"),
            (3, "NEW", "PASS", "inserted"),
        ]
        assert read_rejection_reasons(spark, target) == [
            (2, "already_stored_serial"),
            (3, "already_stored_row_number"),
            (4, "duplicate_serial"),
        ]
    assert original_files == {
        path: path.read_bytes() for path in Path(source_dir).iterdir()
    }
    with pytest.raises(CheckFailed, match="merged exports"):
        load_exports(Warehouse(spark, target), source_dir)


def test_summary_adds_late_results_once_without_double_rounding(spark, floor, target):
    floor.test(cycle_time_seconds=0.01)
    floor.test(cycle_time_seconds=0.02)
    floor.test(tested_at=day(40))
    floor.raw(cycle_time_seconds_text="0.01", outcome_text="NG", failure_code="A")
    source_dir = floor.save()
    for _ in range(2):
        summary = jobs.refresh_yield_daily(spark, source_dir, target).orderBy(
            "test_date"
        )
        assert values(
            summary, "first_pass_yield_pct", "avg_cycle_seconds", "added_units"
        ) == [
            ("66.67", "0.01", 1),
            ("100.00", "40.00", 0),
        ]
    assert len(list(Path(target, DAILY_SUMMARY.name).glob("*/month=2026-02"))) == 1


def test_summary_deduplicates_units_across_exports(spark, floor, target):
    floor.raw(serial_number="TWICE")
    jobs.refresh_yield_daily(spark, floor.save(), target)
    floor.rows[schema.RAW_RESULTS].clear()
    floor.raw(serial_number="TWICE", source_row_number="7")
    floor.raw(serial_number="ONCE")
    summary = jobs.refresh_yield_daily(spark, floor.save(), target)
    assert values(summary, "tested_units", "added_units") == [(2, 2)]


def test_failed_merge_leaves_published_tables_unchanged(
    spark, monkeypatch, floor, target
):
    def fail_publish(warehouse):
        raise ConnectionError("made up for the test")

    floor.test()
    jobs.merge_new_results(spark, floor.save(), target)
    floor.raw()
    source_dir = floor.save()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "publish", fail_publish)
        jobs.merge_new_results(spark, source_dir, target)
    assert Warehouse(spark, target).read(schema.TESTS).count() == 1
    assert jobs.merge_new_results(spark, source_dir, target).count() == 2


def test_summary_matches_full_recompute_after_successive_merges(spark, floor, target):
    floor.test()
    floor.raw()
    source_dir = floor.save()
    jobs.refresh_yield_daily(spark, source_dir, target)
    jobs.merge_new_results(spark, source_dir, target)
    floor.raw(tested_at_text=str(day(-60)))
    jobs.merge_new_results(spark, floor.save(), target)

    warehouse = Warehouse(spark, target)
    model = Model.open(spark, source_dir).replacing(
        {schema.TESTS: warehouse.read(schema.TESTS)}
    )
    assert model.tests.count() == 3
    summary = warehouse.read(DAILY_SUMMARY).drop("added_units", "cycle_seconds")
    assert_same_rows(collect_records(summary), collect_records(yield_daily(model)))


@pytest.mark.parametrize("upsert", [jobs.upsert_lots, jobs.upsert_master_data])
def test_upsert_is_idempotent(spark, tmp_path, target, upsert):
    source_dir = build_edge_case_dataset(tmp_path / "data").save()
    first = upsert(spark, source_dir, target)
    second = upsert(spark, source_dir, target)
    assert {"inserted", "updated"} <= set(values(first, "change_kind"))
    assert set(values(second, "change_kind")) <= {"unchanged", "retained"}
    assert_same_rows(
        collect_records(second.drop("change_kind")),
        collect_records(first.drop("change_kind")),
    )


def test_quarantine_replay_matches_full_reload(spark, floor, target):
    floor.add(schema.STAGED_LOTS, ("late", "L1", "P1", NEW_YEAR))
    floor.raw(source_row_number="1")
    floor.raw(lot_code="LATE", source_row_number="1")
    recovered_id = floor.raw(
        lot_code="LATE", source_row_number="2", serial_number="TWICE"
    )
    floor.raw(source_row_number="2")
    floor.raw(lot_code="LATE", serial_number="TWICE")
    floor.raw(lot_code="LATE", shift_name=None)
    floor.raw(lot_code="NEVER")
    source_dir = floor.save()
    assert values(jobs.replay_quarantine(spark, source_dir, target), "raw_id") == [
        recovered_id
    ]
    assert values(jobs.replay_quarantine(spark, source_dir, target)) == []

    floor.add(schema.LOTS, (4, "LATE", 1, 1, NEW_YEAR))
    source_dir = floor.save()
    assert read_rejection_reasons(spark, target) == sorted(
        values(jobs.quarantine_results(spark, source_dir))
    )
    tests = Warehouse(spark, target).read(schema.TESTS)
    assert_same_rows(
        collect_records(tests), collect_records(jobs.clean_results(spark, source_dir))
    )


def assert_summary_is_current(spark, source_dir, target):
    warehouse = Warehouse(spark, target)
    summary = warehouse.read(DAILY_SUMMARY).drop("added_units", "cycle_seconds")
    recomputed_df = yield_daily(latest_model(Warehouse(spark, source_dir), warehouse))
    assert_same_rows(collect_records(summary), collect_records(recomputed_df))


def test_merge_skips_copy_of_already_merged_export(spark, tmp_path, floor, target):
    def list_data_files():
        warehouse = Warehouse(spark, target)
        return [
            sorted(warehouse.read(table).inputFiles())
            for table in (schema.TESTS, schema.REJECTS)
        ]

    floor.raw()
    floor.raw(shift_name=None)
    jobs.merge_new_results(spark, floor.save(), target)
    original_files = list_data_files()
    floor.rows[schema.RAW_RESULTS].reverse()
    jobs.merge_new_results(
        spark, str(shutil.copytree(floor.save(), tmp_path / "copy")), target
    )
    assert list_data_files() == original_files


def test_summary_stays_current_after_replay_line_reassignment_and_reload(
    spark, floor, target
):
    floor.raw(
        lot_code="LATE", source_row_number="1", outcome_text="NG", failure_code="A"
    )
    floor.raw(source_row_number="1", tested_at_text=str(day(40)))
    floor.raw()
    jobs.replay_quarantine(spark, floor.save(), target)
    jobs.refresh_yield_daily(spark, floor.save(), target)

    floor.add(schema.STAGED_LOTS, ("LATE", "L1", "P1", NEW_YEAR))
    assert values(jobs.replay_quarantine(spark, floor.save(), target), "raw_id") == [1]
    summary = Warehouse(spark, target).read(DAILY_SUMMARY)
    assert values(summary, "tested_units", "first_pass_yield_pct") == [(2, "50.00")]

    floor.file(
        schema.MASTER_LINES,
        "plants.csv",
        "header",
        "SOU,South Works,India,Asia/Kolkata",
    )
    floor.file(schema.MASTER_LINES, "lines.csv", "header", "L1,SOU,East")
    for job in (jobs.upsert_master_data, jobs.clean_results):
        job(spark, floor.save(), target)
        assert_summary_is_current(spark, floor.save(), target)


def test_withdrawal_matches_full_reload_without_withdrawn_rows(spark, floor, target):
    bad_delivery = {"loaded_at": INGESTED_AT + timedelta(days=1)}
    floor.raw(serial_number="A", tested_at_text=str(day(40)), **bad_delivery)
    floor.raw(serial_number="A", source_row_number="7")
    floor.raw(source_row_number="7")
    floor.raw(source_row_number="8", **bad_delivery)
    floor.raw(source_row_number="8", loaded_at=INGESTED_AT + timedelta(days=2))
    floor.raw(source_row_number="8")
    floor.raw(serial_number="B", shift_name=None, **bad_delivery)
    floor.raw(serial_number="B", lot_code="LOT9")
    floor.raw(serial_number="B")
    date_range = {"first": "2026-01-07", "last": "2026-01-07"}
    moved_df = jobs.withdraw_delivery(spark, floor.save(), target, **date_range)
    assert sorted(values(moved_df, "raw_id", "place_before", "place_after")) == [
        (1, "fact", "withdrawn"),
        (2, "quarantine", "fact"),
        (3, "fact", "quarantine"),
        (4, "fact", "withdrawn"),
        (5, "quarantine", "fact"),
        (7, "quarantine", "withdrawn"),
    ]
    assert (
        values(jobs.withdraw_delivery(spark, floor.save(), target, **date_range)) == []
    )

    warehouse = Warehouse(spark, target)
    raw_rows = floor.rows[schema.RAW_RESULTS]
    assert sorted(values(warehouse.read(schema.WITHDRAWN_RESULTS), "raw_id")) == [
        1,
        4,
        7,
    ]
    raw_rows[:] = [
        row for row in raw_rows if row["loaded_at"] != bad_delivery["loaded_at"]
    ]
    source_dir = floor.save()
    assert read_rejection_reasons(spark, target) == sorted(
        values(jobs.quarantine_results(spark, source_dir))
    )
    assert_same_rows(
        collect_records(warehouse.read(schema.TESTS)),
        collect_records(jobs.clean_results(spark, source_dir)),
    )
    assert_summary_is_current(spark, source_dir, target)
