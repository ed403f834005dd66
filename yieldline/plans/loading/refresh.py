"""Full refresh loads that follow the write-audit-publish pattern."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from yieldline.functions.dates import date_of_test
from yieldline.functions.measures import aggregate_counts
from yieldline.model import Model
from yieldline.operators.checks import require_passed
from yieldline.plans.loading.cleaning import (
    LOOKUPS,
    as_rejects,
    judge,
    validate_rows,
    exclude_rejects,
)
from yieldline.plans.loading.lots import load_lots, read_lot_plan, write_lot_plan
from yieldline.plans.loading.master_data import MASTER_FILES, load_master_data
from yieldline.plans.loading.staging import stage_records
from yieldline.plans.loading.summary import rebuild_summary
from yieldline.plans.quality.model_checks import (
    check_reconciliation,
    check_constraints,
    check_references,
    validate_model,
)
from yieldline.plans.reports.views import define_views, register_views
from yieldline.schema import (
    EXPORT_LINES,
    LOTS,
    MASTER_LINES,
    MASTER_TABLES,
    RAW_RESULTS,
    REJECTS,
    STAGED_LOTS,
    TESTS,
    WITHDRAWN_RESULTS,
    Table,
)
from yieldline.session import run_concurrently
from yieldline.sources.csv_files import read_records, restore_files
from yieldline.sources.files import Files
from yieldline.sources.scratch import materialize, scratch_scope
from yieldline.sources.warehouse import Warehouse

MASTER_FOLDER = "master"
LOT_PLAN = "production_lots.csv"
EXPORT_FOLDER = "exports"

_DELIVERY_FOLDERS = (MASTER_FOLDER, EXPORT_FOLDER)
_DIMENSIONS = (*MASTER_TABLES, LOTS)

# Columns of the validated rows that have few distinct values and so use dictionary encoding.
_LOW_CARDINALITY_COLUMNS = (
    *(key for dimension in LOOKUPS for key in dimension.key),
    "shift_name",
    "outcome",
    "cycle_time_seconds",
    "lower_spec_limit",
    "upper_spec_limit",
    "operator_code",
    "faults",
)


def _log_progress(table: Table) -> None:
    logging.getLogger(__name__).info("wrote %s", table.name)


@dataclass(frozen=True)
class Delivery:
    """The paths of one delivery's master files, lot plan and tester exports."""

    master: list[str]
    lot_plan: str
    exports: list[str]

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Delivery:
        """Discover and classify the input files in a delivery folder.

        Master files are at the top level or in ``master/``. Tester exports are everything in
        ``exports/`` plus any other top-level CSV file (the extension is case-insensitive).
        Unrecognised files might contain tests, so they fail the load; in ``master/`` they only log
        a warning. Hidden marker files such as ``_SUCCESS`` are ignored.
        """
        fs = Files(spark, folder)
        names = fs.names(folder)
        nested = [
            f"{subdir}/{name}"
            for subdir in _DELIVERY_FOLDERS
            for name in fs.names(f"{folder}/{subdir}")
        ]
        if unrecognised := [
            path for path in names + nested if _classify_path(path) is None
        ]:
            message = f"{folder} holds files that would not be loaded: {', '.join(unrecognised)}"
            if not all(path.startswith(f"{MASTER_FOLDER}/") for path in unrecognised):
                raise ValueError(message)
            logging.getLogger(__name__).warning(message)
        master, exports = (
            [f"{folder}/{n}" for n in names if _classify_path(n) == kind]
            for kind in _DELIVERY_FOLDERS
        )
        if not master or not exports:
            raise FileNotFoundError(f"{folder} lacks master files or tester exports")
        return cls(master, f"{folder}/{LOT_PLAN}", exports)


def _classify_path(path: str) -> str | None:
    """Return the kind of input at a delivery path, or ``None`` if it is not recognised.

    Hidden CSV files count as unrecognised because Spark would skip them.
    """
    subdir, _, name = path.rpartition("/")
    is_csv = name.lower().endswith((".csv", ".csv.gz"))
    kinds = {file.file_name: MASTER_FOLDER for file in MASTER_FILES}
    if name.startswith(("_", ".")):
        return None if is_csv else "marker"
    if subdir:
        return (
            subdir
            if subdir == EXPORT_FOLDER
            else kinds.get(name.removeprefix("file_name="))
        )
    kinds |= {known: known for known in (*_DELIVERY_FOLDERS, LOT_PLAN)}
    return EXPORT_FOLDER if is_csv and name.lower() not in kinds else kinds.get(name)


def restore_delivery(archive: Warehouse, folder: str) -> None:
    """Restore an archived delivery to its original form as a folder of CSV files."""
    run_concurrently(
        archive.spark,
        lambda: restore_files(archive.read(MASTER_LINES), f"{folder}/{MASTER_FOLDER}"),
        lambda: write_lot_plan(archive.read(STAGED_LOTS), f"{folder}/{LOT_PLAN}"),
        lambda: restore_files(archive.read(EXPORT_LINES), f"{folder}/{EXPORT_FOLDER}"),
    )


def refresh_model(
    spark: SparkSession,
    folder: str,
    target: str,
    row_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Rebuild all tables in ``target`` from the delivery in ``folder`` and return the load summary.

    If validation fails or the job is interrupted, readers still see the previous tables.
    ``row_bounds`` is the minimum and maximum expected test count. Shared views are repointed to
    the new tables; if there are none, temporary views are registered in the session.
    """
    delivery = Delivery.find(spark, folder)
    warehouse = Warehouse(spark, target)
    model = Model(warehouse.read)

    def load_dimensions() -> None:
        _, plan = run_concurrently(
            spark,
            lambda: load_master_data(warehouse, delivery.master),
            lambda: materialize(read_lot_plan(spark, delivery.lot_plan)),
        )
        load_lots(warehouse, plan, model)

    def stage_exports() -> None:
        warehouse.replace(
            {RAW_RESULTS: stage_records(read_records(spark, delivery.exports))}
        )

    with scratch_scope(spark):
        run_concurrently(spark, load_dimensions, stage_exports)
    raw = warehouse.read(RAW_RESULTS)
    run_concurrently(
        spark,
        lambda: write_results(warehouse, raw, model),
        lambda: require_passed(check_constraints(model, _DIMENSIONS)),
        lambda: require_passed(check_references(model, _DIMENSIONS)),
    )
    # The views are planned while the checks run, and registered only if the checks pass.
    _, views, summary = run_concurrently(
        spark,
        lambda: _validate_and_publish(warehouse, raw, model, row_bounds),
        lambda: (
            {}
            if warehouse.views
            else define_views(Model(warehouse.read), validated=True)
        ),
        lambda: load_summary(warehouse),
    )
    register_views(views)
    return summary


def load_results(
    raw: DataFrame,
    model: Model,
    target: str,
    load_id: str,
    on_written: Callable[[Table], None] = _log_progress,
) -> None:
    """Clean ``raw`` into a fact table and a reject table, and publish them together.

    ``load_id`` identifies the input. To resume an interrupted load, call again with the same id:
    completed tables are reused, and an already published load is skipped. ``on_written`` is called
    after each table is written.
    """
    warehouse = Warehouse(raw.sparkSession, target, load_id)
    if load_id not in warehouse.marks(TESTS):
        write_results(warehouse, raw, model, on_written)
        _validate_and_publish(warehouse, raw, model)


def write_results(
    warehouse: Warehouse,
    raw: DataFrame,
    model: Model,
    on_written: Callable[[Table], None] = _log_progress,
) -> None:
    """Write the reject and fact tables for all of ``raw``, without publishing them.

    Rejects are written first and need only a few columns. The remaining rows form the fact table,
    so a restart that recovers the rejects does not have to determine them again.
    """
    if warehouse.has(WITHDRAWN_RESULTS):
        warehouse.replace({WITHDRAWN_RESULTS: raw.limit(0)})
    missing = [table for table in (REJECTS, TESTS) if not warehouse.recover(table)]
    if not missing:
        return
    with scratch_scope(warehouse.spark):
        validated = validate_rows(raw, model)
        if REJECTS in missing:
            validated = materialize(validated, _LOW_CARDINALITY_COLUMNS)
            warehouse.replace({REJECTS: as_rejects(judge(validated))})
            on_written(REJECTS)
        if TESTS in missing:
            warehouse.replace(
                {TESTS: exclude_rejects(validated, warehouse.read(REJECTS))}
            )
            on_written(TESTS)


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Return a single row of counts for the layers of a loaded warehouse."""

    def count_rows(table: Table) -> Column:
        return warehouse.read(table).agg(count("*")).scalar()

    daily_counts = aggregate_counts(
        warehouse.read(TESTS), date_of_test(), "line_id", "product_id"
    )
    count_columns = ("tested_units", "passed_units", "failed_units")
    return daily_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        count("*").alias("daily_summary_rows"),
    ).select(
        count_rows(RAW_RESULTS).alias("raw_rows"),
        col("tested_units").alias("clean_rows"),
        count_rows(REJECTS).alias("rejected_rows"),
        "passed_units",
        "failed_units",
        count_rows(LOTS).alias("lot_rows"),
        "daily_summary_rows",
    )


def _validate_and_publish(
    warehouse: Warehouse,
    raw: DataFrame,
    model: Model,
    row_bounds: tuple[int, int] | None = None,
) -> None:
    """Validate the fact table, rebuild the summary if it exists, and publish the load.

    Reconciliation already proves that test ids are unique, so the constraint check skips that.
    """
    loaded = model.replacing({TESTS: warehouse.read(TESTS)})
    run_concurrently(
        warehouse.spark,
        lambda: require_passed(
            check_constraints(loaded, [TESTS], proven_keys=TESTS.key)
        ),
        lambda: require_passed(validate_model(loaded, row_bounds, [TESTS])),
        lambda: require_passed(
            check_reconciliation(raw, loaded.tests, warehouse.read(REJECTS))
        ),
        lambda: warehouse.statistics(TESTS),
    )
    rebuild_summary(warehouse, model)
    warehouse.marks(TESTS)[warehouse.load_id] = 1
    warehouse.publish()
