"""Entry points for the load jobs.

Each job treats ``data_dir`` as read-only input and writes to the warehouse at ``target``. Without a
target, the output tables last only for the lifetime of the application, as in a dry run.
"""

from __future__ import annotations

import hashlib
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from yieldline.functions.dates import utc_date
from yieldline.functions.measures import is_failed
from yieldline.model import Model
from yieldline.operators.checks import union_by_name
from yieldline.plans.loading import (
    cleaning,
    clustering,
    incremental,
    lots,
    master_data,
    parsing,
    refresh,
    summary,
    used_keys,
)
from yieldline.plans.loading.incremental import latest_model
from yieldline.plans.loading.staging import stage_records
from yieldline.schema import (
    EXPORT_LINES,
    LOTS,
    MASTER_LINES,
    RAW_RESULTS,
    REJECTS,
    STAGED_LOTS,
    TESTS,
    WITHDRAWN_RESULTS,
    Table,
)
from yieldline.session import run_concurrently
from yieldline.sources.csv_files import read_records, restore_files
from yieldline.sources.scratch import create_scratch_folder
from yieldline.sources.warehouse import Warehouse, open_target


class _SimulatedInterruption(Exception):
    """Raised to interrupt the first load attempt when simulating failure recovery."""


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    row_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Rebuild the raw layer, dimensions, tests, quarantine and views from the archived delivery."""
    folder = create_scratch_folder(spark, "delivery")
    refresh.restore_delivery(Warehouse(spark, data_dir), folder)
    return refresh.refresh_model(
        spark, folder, open_target(spark, target).root, row_bounds
    )


def stage_raw_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the tester export files as raw text, assigning ids in arrival order."""
    warehouse = open_target(spark, target)
    records = read_records(spark, _restore_archive(spark, data_dir, EXPORT_LINES))
    warehouse.replace({RAW_RESULTS: stage_records(records)})
    warehouse.publish()
    return warehouse.read(RAW_RESULTS).drop("loaded_at")


def load_master_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the five master files into clean dimensions with new ids, and return their entries."""
    warehouse = open_target(spark, target)
    master_data.load_master_data(
        warehouse, _restore_archive(spark, data_dir, MASTER_LINES)
    )
    warehouse.publish()
    return master_data.as_entries(Model(warehouse.read))


def upsert_master_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert updated master files into the existing dimensions, preserving their surrogate keys."""
    warehouse = open_target(spark, target)
    current_model = latest_model(Warehouse(spark, data_dir), warehouse)
    folder = _restore_archive(spark, data_dir, MASTER_LINES)
    entries = master_data.upsert_master_data(warehouse, current_model, folder)
    summary.reassign_line_plants(warehouse, Model(warehouse.read))
    warehouse.publish()
    return entries


def load_lots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the lot plan: clean its codes, resolve line and product keys, and assign lot ids."""
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    lots.load_lots(warehouse, source.read(STAGED_LOTS), Model(source.read))
    warehouse.publish()
    return warehouse.read(LOTS).select(
        "lot_code", "lot_id", "line_id", "product_id", "planned_start_date"
    )


def upsert_lots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert a new lot plan into the existing lots, preserving the ids that tests reference."""
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    current_model = latest_model(source, warehouse)
    changed = lots.upsert_lots(warehouse, source.read(STAGED_LOTS), current_model)
    warehouse.publish()
    return changed


def parse_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and cast raw rows; unparseable values become null and flag the row as malformed."""
    return parsing.parse_results(Warehouse(spark, data_dir).read(RAW_RESULTS))


def clean_results(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the fact table of first-pass tests from the raw rows.

    With ``strict``, any malformed value fails the job before it writes.
    """
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    raw = source.read(RAW_RESULTS)
    model = Model(source.read)
    cleaning.require_unique_codes(model)
    if strict:
        cleaning.require_well_formed(raw)
    warehouse.replace({TESTS: cleaning.accepted_tests(raw, model)})
    summary.rebuild_summary(warehouse, latest_model(source, warehouse))
    warehouse.publish()
    return warehouse.read(TESTS)


def quarantine_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every raw row rejected by cleaning, with all its rejection reasons."""
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    classified = cleaning.get_rejection_reasons(
        source.read(RAW_RESULTS), Model(source.read)
    )
    warehouse.replace({REJECTS: cleaning.as_rejects(classified)})
    used_keys.invalidate(warehouse)
    warehouse.publish()
    return warehouse.read(REJECTS).select("raw_id", "rejection_reason")


def write_clustered_fact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Write tests partitioned by month and sorted by common filter columns; return control totals."""
    warehouse = open_target(spark, target)
    suffix = hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]
    model = Model.open(spark, data_dir)
    warehouse.replace({TESTS: model.tests})
    summary.rebuild_summary(warehouse, model)
    warehouse.publish()
    fact = clustering.register_fact(
        warehouse, table_name or f"clustered_tests_{suffix}"
    )
    return clustering.monthly_totals(fact)


def merge_new_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the raw rows into the fact table, preserving each unit's existing first pass.

    A target with no fact table is seeded from ``data_dir``. The result's ``origin`` column
    distinguishes those tests from the merged ones.
    """
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    incremental.copy_missing_tables(warehouse, source, TESTS)
    incremental.merge_export(
        warehouse, source.read(RAW_RESULTS), latest_model(source, warehouse)
    )
    warehouse.publish()
    max_stored_id = source.read(TESTS).agg(F.max("test_result_id")).scalar()
    origin = when(col("test_result_id") <= max_stored_id, "stored").otherwise(
        "inserted"
    )
    return warehouse.read(TESTS).withColumn("origin", origin)


def refresh_yield_daily(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add new tests from the raw rows to the daily yield summary, including late-arriving ones."""
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    model = latest_model(source, warehouse)
    if not warehouse.has(summary.DAILY_SUMMARY):
        summary.build_summary(warehouse, model)
        warehouse.publish()
    summary.add_export_to_summary(warehouse, source.read(RAW_RESULTS), model)
    warehouse.publish()
    return warehouse.read(summary.DAILY_SUMMARY).drop("cycle_seconds")


def replay_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the next lot plan, then recover and return quarantined tests with late-arriving lots."""
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    raw = source.read(RAW_RESULTS)
    initial_model = latest_model(source, warehouse)
    tasks = [
        lambda: lots.upsert_lots(warehouse, source.read(STAGED_LOTS), initial_model)
    ]
    if not warehouse.has(REJECTS):
        tasks.append(lambda: refresh.write_results(warehouse, raw, Model(source.read)))
    run_concurrently(spark, *tasks)
    warehouse.publish()

    updated_model = latest_model(source, warehouse)
    recovered = incremental.replay_rejects(warehouse, raw, updated_model)
    warehouse.publish()
    return updated_model.describe(recovered, LOTS).select(
        col("test_result_id").alias("raw_id"),
        "serial_number",
        "lot_code",
        "tested_at",
        "outcome",
    )


def withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date | str = "2026-05-11",
    last: date | str = "2026-05-17",
) -> DataFrame:
    """Roll back the raw rows loaded in a UTC date range; return the rows that move between tables.

    A target with no rejects table first gets a full load of the raw rows and a daily summary.
    """
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    raw = source.read(RAW_RESULTS)
    model = latest_model(source, warehouse)
    if not warehouse.has(REJECTS):
        cleaning.require_unique_codes(model)
        refresh.write_results(warehouse, raw, model)
        summary.build_summary(warehouse, model)
        warehouse.publish()

    def get_row_locations(output_col: str) -> DataFrame:
        tables = {"fact": TESTS, "quarantine": REJECTS, "withdrawn": WITHDRAWN_RESULTS}
        id_dfs = (
            warehouse.read_or_empty(table).select(table.key[-1], lit(label))
            for label, table in tables.items()
        )
        return union_by_name(*(df.toDF("raw_id", output_col) for df in id_dfs))

    locations_before = get_row_locations("place_before")
    moved_ids = incremental.withdraw_rows(warehouse, raw, model, first, last)
    warehouse.publish()
    serials = raw.join(moved_ids, "raw_id").select(
        "raw_id", parsing.parsed("serial_number")
    )
    return serials.join(locations_before, "raw_id").join(
        get_row_locations("place_after"), "raw_id"
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stop_after: str = REJECTS.name,
) -> DataFrame:
    """Simulate recovery: interrupt a load after one table, resume it, and return daily row counts."""
    source = Warehouse(spark, data_dir)
    raw = source.read(RAW_RESULTS)
    model = Model(source.read)
    target = open_target(spark, target).root
    load_id = source.version(RAW_RESULTS, *cleaning.LOOKUPS)

    def interrupt_load(table: Table) -> None:
        if table.name == stop_after:
            raise _SimulatedInterruption(f"stopped after writing {table.name}")

    with suppress(_SimulatedInterruption):
        refresh.load_results(raw, model, target, load_id, on_written=interrupt_load)
    refresh.load_results(raw, model, target, load_id)

    published = Warehouse(spark, target)
    accepted = published.read(TESTS).select(
        col("test_result_id").alias("raw_id"), "outcome"
    )
    return (
        accepted.unionByName(
            published.read(REJECTS).select("raw_id"), allowMissingColumns=True
        )
        .join(raw, "raw_id")
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            count("outcome").alias("clean_rows"),
            count_if(isnull("outcome")).alias("rejected_rows"),
            count_if(is_failed()).alias("failed_units"),
        )
    )


def _restore_archive(spark: SparkSession, data_dir: str, archive: Table) -> str:
    """Restore archived lines to CSV files and return the output folder."""
    folder = f"{create_scratch_folder(spark, 'delivery')}/{archive.name}"
    restore_files(Warehouse(spark, data_dir).read(archive), folder)
    return folder
