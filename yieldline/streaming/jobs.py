"""Entry points that backfill each stream from the tables in ``data_dir`` and return its output.

Each takes the options of its stream, a number of ``batches``, and the ``target`` warehouse for the
stream's tables and checkpoints. Without a target these last only as long as the application. The
two streams that aggregate in Spark's state store also take their number of ``state_partitions``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from yieldline.functions.dates import date_of_test
from yieldline.model import Model
from yieldline.plans.loading.incremental import latest_model
from yieldline.plans.loading.lots import upsert_lots
from yieldline.plans.loading.summary import DAILY_SUMMARY, build_summary
from yieldline.plans.reports.yields import DAILY_KEY
from yieldline.schema import (
    EXPORT_LINES,
    LINES,
    PLANTS,
    PRODUCTS,
    RAW_RESULTS,
    REJECTS,
    STAGED_LOTS,
    TESTS,
    Table,
)
from yieldline.sources.warehouse import Warehouse, open_target
from yieldline.streaming import ingest, lot_runs, recovery, summaries
from yieldline.streaming.replay import backfill, backfill_files
from yieldline.streaming.runner import STATE_PARTITIONS, create_streaming_session

DEFAULT_NUM_BATCHES = 3


def stream_stage_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stage tester export files from a watched folder, and return record counts per file."""
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    _backfill_exports(
        source, warehouse, partial(ingest.stage_exports, warehouse), batches
    )
    return (
        Warehouse(spark, warehouse.root)
        .read_or_empty(RAW_RESULTS)
        .groupBy("file_name")
        .agg(
            count("*").alias("record_count"),
            count_if("malformed_record").alias("malformed_records"),
            count("serial_number").alias("serial_records"),
        )
    )


def stream_clean_results(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean the raw rows in micro-batches, and return each row's destination."""
    options["model"] = Model.open(spark, data_dir)
    options["in_id_order"] = True
    snapshot = _backfill(spark, data_dir, RAW_RESULTS, ingest.clean_results, **options)
    accepted = snapshot.read_or_empty(TESTS).select(
        "test_result_id", "serial_number", lit("fact")
    )
    rejected = snapshot.read_or_empty(REJECTS).select(
        "raw_id", "serial_number", lit("quarantine")
    )
    return accepted.union(rejected).toDF("raw_id", "serial_number", "destination")


def stream_load_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stage, clean and summarise export files as they arrive, and return the daily summary.

    A new target is seeded with the source lot plan. ``last_raw_id`` is a group's highest test id.
    """
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    if not warehouse.has(DAILY_SUMMARY):
        initial_model = latest_model(source, warehouse).replacing(
            {TESTS: warehouse.read_or_empty(TESTS)}
        )
        upsert_lots(warehouse, source.read(STAGED_LOTS), initial_model)
        build_summary(warehouse, initial_model)
        warehouse.publish()
    model = latest_model(source, warehouse)
    build_writer = partial(ingest.load_exports, warehouse, model=model)
    _backfill_exports(source, warehouse, build_writer, batches)

    snapshot = Warehouse(spark, warehouse.root)
    daily_groups = snapshot.read_or_empty(TESTS).groupBy(
        date_of_test(), "line_id", "product_id"
    )
    last_ids = daily_groups.agg(F.max("test_result_id").alias("last_raw_id"))
    last_ids = model.describe(last_ids, LINES, PLANTS, PRODUCTS).select(
        *DAILY_KEY, "last_raw_id"
    )
    summary = snapshot.read(DAILY_SUMMARY).drop("added_units", "cycle_seconds")
    return summary.join(last_ids, list(DAILY_KEY), "left")


def stream_yield_daily(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Update the daily yield summary as tests arrive, including late-arriving ones."""
    options["model"] = Model.open(spark, data_dir)
    options.setdefault("state_partitions", STATE_PARTITIONS)
    snapshot = _backfill(
        spark, data_dir, summaries.YIELD_INPUT, summaries.yield_daily, **options
    )
    return snapshot.read_or_empty(DAILY_SUMMARY).drop("added_units", "cycle_seconds")


def stream_station_alerts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Alert on stations with a high defect rate over an eight-hour sliding window."""
    options["model"] = Model.open(spark, data_dir)
    options.setdefault("state_partitions", STATE_PARTITIONS)
    snapshot = _backfill(
        spark, data_dir, summaries.ALERT_INPUT, summaries.station_alerts, **options
    )
    return snapshot.read_or_empty(summaries.ALERTS)


def stream_lot_runs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track each lot's uninterrupted test runs and their failures as tests arrive."""
    snapshot = _backfill(
        spark, data_dir, lot_runs.RUN_INPUT, lot_runs.track_lot_runs, **options
    )
    return snapshot.read_or_empty(lot_runs.LOT_RUNS)


def stream_unrecovered_failures(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Match failures with passing retests, and flag the units not recovered within a day."""
    snapshot = _backfill(
        spark, data_dir, recovery.RECOVERY_INPUT, recovery.track_recovery, **options
    )
    return snapshot.read_or_empty(recovery.FAILURES)


def _backfill_exports(
    source: Warehouse,
    warehouse: Warehouse,
    build_writer: Callable[[str], DataStreamWriter],
    batches: int,
) -> None:
    inbox_dir = f"{warehouse.root}/inbox/{EXPORT_LINES.name}"
    backfill_files(source.read(EXPORT_LINES), inbox_dir, build_writer, batches)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    build_writer: Callable[..., DataStreamWriter],
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    state_partitions: int | None = None,
    in_id_order: bool = False,
    **options,
) -> Warehouse:
    """Replay a stored table through a stream, and return the target's resulting snapshot."""
    warehouse = open_target(spark, target)
    session = (
        spark
        if state_partitions is None
        else create_streaming_session(spark, state_partitions)
    )
    backfill(
        Warehouse(session, data_dir),
        table,
        f"{warehouse.root}/inbox/{build_writer.__name__}",
        lambda stream: build_writer(warehouse, stream, **options),
        batches,
        in_id_order,
    )
    return Warehouse(spark, warehouse.root)
