"""Tests for full refreshes: CSV ingestion, resuming interrupted loads and validation failures."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_records, values
from tests.floor import EXPORT_HEADER, day, make_export_line, write_sample_delivery
from yieldline import CheckFailed, Model, Warehouse, schema
from yieldline.plans.loading import jobs, lots, master_data, refresh
from yieldline.plans.loading.cleaning import judge
from yieldline.plans.loading.refresh import Delivery, load_results, refresh_model


def test_refresh_from_flat_folder_is_idempotent(spark, tmp_path, target):
    folder = write_sample_delivery(tmp_path / "delivery")
    assert values(refresh_model(spark, folder, target)) == [(4, 2, 2, 1, 1, 1, 1)]
    snapshot = Warehouse(spark, target)
    assert sorted(
        values(snapshot.read(schema.REJECTS), "raw_id", "rejection_reason")
    ) == [
        (3, "duplicate_serial"),
        (4, "malformed_record"),
    ]
    assert values(
        snapshot.read(master_data.REJECTED_MASTER_ROWS), "code", "reason"
    ) == [("L2", "unknown_plant")]
    assert sorted(values(snapshot.read(lots.REJECTED_LOTS), "lot_code", "reason")) == [
        ("LOT0", "missing_field"),
        ("LOT2", "unknown_line"),
        ("LOT3", "missing_field"),
        ("LOT4", "missing_field"),
    ]
    assert values(spark.table("v_yield_daily"), "first_pass_yield_pct") == ["50.00"]

    refresh_model(spark, folder, target)
    for table in schema.MODEL_TABLES:
        assert_same_rows(
            collect_records(Warehouse(spark, target).read(table)),
            collect_records(snapshot.read(table)),
        )


def test_failed_validation_publishes_nothing(spark, tmp_path, target):
    folder = write_sample_delivery(tmp_path / "delivery")
    refresh_model(spark, folder, target, row_bounds=(2, 2))
    Path(folder, "second_export.csv").write_text(
        f"{EXPORT_HEADER}\n{make_export_line(9)}\n"
    )
    with pytest.raises(CheckFailed, match="row_count"):
        refresh_model(spark, folder, target, row_bounds=(2, 2))
    published = Warehouse(spark, target)
    assert published.read(schema.RAW_RESULTS).count() == 4
    assert published.read(schema.TESTS).count() == 2


@pytest.mark.parametrize("last_written", [schema.REJECTS, schema.TESTS])
def test_interrupted_load_is_atomic_and_resumable(spark, floor, target, last_written):
    def run_load(load_id, on_written):
        source = Warehouse(spark, floor.save())
        raw_df = source.read(schema.RAW_RESULTS)
        load_results(raw_df, Model(source.read), target, load_id, on_written)

    def get_published_counts():
        warehouse = Warehouse(spark, target)
        return (
            warehouse.read(schema.TESTS).count(),
            warehouse.read(schema.REJECTS).count(),
        )

    def fail_after_write(table):
        written_tables.append(table)
        if table is last_written:
            raise ConnectionError

    floor.raw()
    run_load("monday", lambda table: None)
    floor.raw()
    floor.raw(shift_name=None)
    written_tables = []
    with pytest.raises(ConnectionError):
        run_load("tuesday", fail_after_write)
    assert get_published_counts() == (1, 0)

    # Simulate a partial write with a synthetic, truncated Parquet file.
    partial_dir = Path(target, schema.TESTS.name, "tuesday-0")
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_bytes(b"PAR1")
    for _ in range(2):
        run_load("tuesday", written_tables.append)
        assert get_published_counts() == (2, 1)
    assert written_tables == [schema.REJECTS, schema.TESTS]


def test_clustered_table_overwrite_preserves_rows_and_supports_pruning(
    spark, floor, target
):
    for i in range(0, 90, 3):
        floor.test("FAIL" if i % 2 else "PASS", tested_at=day(i), line_id=1 + i % 2)
    folder = floor.save()
    for _ in range(2):
        totals_df = jobs.write_clustered_fact(spark, folder, target, "clustered")
        assert sum(values(totals_df, "tested_units")) == 30

    fact_df = spark.table("clustered")
    assert_same_rows(
        collect_records(fact_df.drop("month")),
        collect_records(Model.open(spark, folder).tests),
    )
    metadata = dict(
        values(spark.sql("DESCRIBE EXTENDED clustered"), "col_name", "data_type")
    )
    assert metadata["Statistics"].endswith("30 rows")

    # Corrupt the January files: partition pruning must skip them when reading February.
    january_files = list(Path(target).rglob("month=2026-01/*.parquet"))
    for path in january_files:
        path.write_bytes(b"damaged")
    assert january_files and fact_df.filter(col("month") == "2026-02").count() == 10


def test_read_lot_plan_returns_same_rows_for_file_and_folder(spark, tmp_path):
    lines = ["", 'LOT0,"L1', *(f"LOT{i},L1,P1,2026-01-01" for i in range(1, 101))]
    (tmp_path / "plan").mkdir()
    (tmp_path / "plan" / "part.csv").write_text("\n".join(lines))
    file_rows = collect_records(
        lots.read_lot_plan(spark, str(tmp_path / "plan" / "part.csv"))
    )
    folder_rows = collect_records(lots.read_lot_plan(spark, str(tmp_path / "plan")))
    assert len(file_rows) == 101
    assert_same_rows(folder_rows, file_rows)


def test_lot_plan_round_trip_preserves_special_characters(spark, tmp_path):
    plan = [
        (code, " l1", None, date(2026, 1, 1)) for code in ('A,"B"', "C\r\nD", "\tE ")
    ]
    lots.write_lot_plan(
        spark.createDataFrame(plan, schema.STAGED_LOTS.ddl), str(tmp_path / "plan")
    )
    assert sorted(values(lots.read_lot_plan(spark, str(tmp_path / "plan")))) == sorted(
        plan
    )


def test_export_file_matching_is_case_insensitive(spark, tmp_path, target):
    folder = write_sample_delivery(tmp_path / "delivery")
    Path(folder, "SECOND.CSV").write_text(f"{EXPORT_HEADER}\n{make_export_line(9)}\n")
    Path(folder, "THIRD.CSV.GZ").write_bytes(
        gzip.compress(f"\n{make_export_line(10)}".encode())
    )
    Path(folder, "_SUCCESS").touch()
    assert values(refresh_model(spark, folder, target), "raw_rows", "clean_rows") == [
        (6, 4)
    ]


def test_unknown_master_file_is_logged(spark, caplog, tmp_path):
    master_dir = Path(write_sample_delivery(tmp_path / "delivery"), "master")
    master_dir.mkdir()
    (master_dir / "shifts.csv").touch()
    Delivery.find(spark, str(master_dir.parent))
    assert "would not be loaded: master/shifts.csv" in caplog.text


@pytest.mark.parametrize(
    "name", ["export.txt", "_late.csv", "exports/.late.csv", "PLANTS.CSV"]
)
def test_load_fails_if_file_would_be_skipped(spark, tmp_path, target, name):
    skipped_file = Path(write_sample_delivery(tmp_path / "delivery"), name)
    skipped_file.parent.mkdir(exist_ok=True)
    skipped_file.write_text(f"{EXPORT_HEADER}\n{make_export_line(9)}\n")
    with pytest.raises(ValueError, match=f"would not be loaded: {name}"):
        refresh_model(spark, str(tmp_path / "delivery"), target)


def test_resumed_load_does_not_revalidate_export(spark, monkeypatch, floor):
    def record_call(screened_df):
        calls.append(screened_df)
        return judge(screened_df)

    floor.raw(serial_number="U", source_row_number="7")
    floor.raw(serial_number="U")
    floor.raw(source_row_number="7")
    floor.raw(serial_number="V", shift_name=None)
    floor.raw(serial_number="V")
    floor.raw(outcome_text="NG", failure_code="A")
    calls = []
    monkeypatch.setattr(refresh, "judge", record_call)
    daily_df = jobs.resume_stopped_load(spark, floor.save())
    assert values(daily_df, "clean_rows", "rejected_rows", "failed_units") == [
        (2, 4, 1)
    ]
    assert len(calls) == 1


def test_load_dictionary_encodes_low_cardinality_columns(spark, monkeypatch, floor):
    def capture_encodings(screened_df):
        (path,) = screened_df.inputFiles()
        for column in pq.read_metadata(path).row_group(0).to_dict()["columns"]:
            encoded[column["path_in_schema"]] = "DICTIONARY" in "".join(
                column["encodings"]
            )
        return judge(screened_df)

    for _ in range(50):
        floor.raw()
    encoded = {}
    monkeypatch.setattr(refresh, "judge", capture_encodings)
    assert values(jobs.resume_stopped_load(spark, floor.save()), "clean_rows") == [50]
    assert (
        encoded["line_id"] and encoded["operator_code"] and not encoded["serial_number"]
    )
