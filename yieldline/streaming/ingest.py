"""Stage and clean tester exports as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yieldline.model import Model
from yieldline.plans.loading import used_keys
from yieldline.plans.loading.cleaning import (
    as_rejects,
    judge,
    require_unique_codes,
    validate_rows,
    exclude_rejects,
)
from yieldline.plans.loading.incremental import append_results, require_own_raw_ids
from yieldline.plans.loading.staging import stage_records
from yieldline.schema import RAW_RESULTS, TESTS
from yieldline.sources.csv_files import number_records, scan_lines
from yieldline.sources.scratch import materialize
from yieldline.sources.warehouse import Warehouse
from yieldline.streaming.runner import create_warehouse_writer

_LAST_RAW_ID = "last_raw_id"


def stage_exports(warehouse: Warehouse, folder: str) -> DataStreamWriter:
    """Append new export files in ``folder`` to the raw layer, each exactly once.

    Raw ids are consecutive across micro-batches, so the rows are ready for cleaning.
    """
    return create_warehouse_writer(
        _read_line_stream(warehouse.spark, folder),
        warehouse,
        RAW_RESULTS,
        _append_raw_records,
    )


def clean_results(
    warehouse: Warehouse, raw_stream: DataFrame, model: Model
) -> DataStreamWriter:
    """Route a stream of raw rows, in ``raw_id`` order, to the fact or the reject table."""
    require_own_raw_ids(warehouse)
    require_unique_codes(model)
    return create_warehouse_writer(
        raw_stream, warehouse, TESTS, partial(_route_raw_rows, model=model)
    )


def load_exports(
    warehouse: Warehouse, folder: str, model: Model | None = None
) -> DataStreamWriter:
    """Incrementally update a loaded warehouse, staging and cleaning each batch in one release.

    Codes resolve against ``model`` if given, otherwise against the warehouse's current dimensions.
    """
    require_own_raw_ids(warehouse)

    def load_batch(snapshot: Warehouse, lines: DataFrame) -> None:
        _route_raw_rows(
            snapshot,
            _append_raw_records(snapshot, lines),
            model or Model(snapshot.read),
        )

    return create_warehouse_writer(
        _read_line_stream(warehouse.spark, folder), warehouse, RAW_RESULTS, load_batch
    )


def _read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines with no per-trigger file limit, which could split a multi-part export."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return scan_lines(spark.readStream.option("maxFileAge", "36500d"), folder)


def _append_raw_records(snapshot: Warehouse, lines: DataFrame) -> DataFrame:
    """Append the records parsed from ``lines`` to the raw layer, and return the new rows."""
    last_id = snapshot.marks(RAW_RESULTS).get(_LAST_RAW_ID)
    if last_id is None:
        last_id = (
            snapshot.read_or_empty(RAW_RESULTS).agg(F.max("raw_id")).first()[0] or 0
        )
    raw_rows = stage_records(number_records(lines, after=last_id))
    snapshot.append({RAW_RESULTS: raw_rows})
    snapshot.marks(RAW_RESULTS)[_LAST_RAW_ID] = last_id + raw_rows.count()
    return raw_rows


def _route_raw_rows(snapshot: Warehouse, raw_rows: DataFrame, model: Model) -> None:
    """Append raw rows to the fact or the reject table, and to the daily summary if there is one.

    The used keys table holds the state for deduplicating across batches.
    """
    validated = materialize(validate_rows(raw_rows, model))
    rejects = materialize(
        as_rejects(judge(validated, used_keys.look_up_used_keys(snapshot, validated)))
    )
    append_results(snapshot, exclude_rejects(validated, rejects), rejects, model)
