"""Sessionize each lot's tests into uninterrupted runs.

Spark's session windows only emit a run once the watermark has closed it, and then drop late data.
Here any late-arriving test can still extend a run or merge two runs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from yieldline.functions.dates import month_label, time_bucket
from yieldline.functions.measures import is_failed
from yieldline.functions.periods import get_overlapping_months
from yieldline.parameters import require_positive
from yieldline.schema import TESTS, Table
from yieldline.sources.scratch import materialize
from yieldline.sources.warehouse import Warehouse
from yieldline.streaming.runner import create_warehouse_writer

RUN_INPUT = TESTS.narrowed("lot_id", "tested_at", "outcome")

LOT_RUNS = Table(
    "lot_runs",
    {
        "lot_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "tested_units": "bigint",
        "failed_units": "bigint",
    },
    key=("lot_id", "started_at"),
    month_of="started_at",
)

_RUN_BOUNDARY_COLUMNS = ("started_at", "ended_at")
_RANGE_SEPARATOR = " through "


def track_lot_runs(
    warehouse: Warehouse, tests: DataFrame, max_pause_hours: float = 4
) -> DataStreamWriter:
    """Maintain the table of runs: a lot's tests with no gap longer than ``max_pause_hours``.

    Runs are partitioned by start month, and a marker records each month range that a run spans.
    This lets a batch read only the partitions whose runs are close in time to its own tests.
    """
    require_positive(max_pause_hours=max_pause_hours)
    max_gap = timedelta(hours=max_pause_hours)

    def upsert_runs(snapshot: Warehouse, batch: DataFrame) -> None:
        partial_runs = materialize(_aggregate_partial_runs(batch, max_gap))
        batch_months = get_overlapping_months(
            partial_runs, *_RUN_BOUNDARY_COLUMNS, max_gap
        )
        markers = snapshot.marks(LOT_RUNS)
        spans = (
            marker.split(_RANGE_SEPARATOR)
            for marker in markers
            if _RANGE_SEPARATOR in marker
        )
        start_months = {
            start
            for start, end in spans
            if any(start <= m <= end for m in batch_months)
        }
        existing = snapshot.read_or_empty(LOT_RUNS, batch_months | start_months)
        runs = materialize(
            _merge_runs(
                existing.join(partial_runs, "lot_id", "left_semi"),
                partial_runs,
                max_gap,
            )
        )
        snapshot.upsert(LOT_RUNS, runs, delete_when=col("absorbed"))
        new_spans = (
            runs.select(*map(month_label, _RUN_BOUNDARY_COLUMNS)).distinct().collect()
        )
        markers.update({_RANGE_SEPARATOR.join(span): 1 for span in new_spans})

    return create_warehouse_writer(tests, warehouse, LOT_RUNS, upsert_runs)


def _aggregate_partial_runs(tests: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate by lot and ``max_gap`` time bucket, whose tests always belong to one run."""
    return (
        tests.groupBy("lot_id", time_bucket(col("tested_at"), max_gap))
        .agg(
            F.min("tested_at").alias("started_at"),
            F.max("tested_at").alias("ended_at"),
            count("*").alias("tested_units"),
            count_if(is_failed()).alias("failed_units"),
        )
        .select(*LOT_RUNS.columns)
    )


def _merge_runs(
    existing: DataFrame, partial_runs: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return new and updated runs, plus existing runs merged into them, flagged ``absorbed``."""
    intervals = existing.withColumn("new", lit(False))
    intervals = intervals.unionByName(partial_runs.withColumn("new", lit(True)))
    # An existing run sorts before a partial run with the same start, so no key is changed twice.
    lot_window = Window.partitionBy("lot_id").orderBy("started_at", "new")
    prev_max_end = F.max("ended_at").over(
        lot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_absorbed = coalesce(col("started_at") <= prev_max_end + lit(max_gap), lit(False))
    run_window = Window.partitionBy("lot_id", "run_no")
    return (
        intervals.withColumn("absorbed", is_absorbed)
        .withColumn("run_no", count_if(~col("absorbed")).over(lot_window))
        .withColumns(
            {
                "ended_at": F.max("ended_at").over(run_window),
                "tested_units": F.sum("tested_units").over(run_window),
                "failed_units": F.sum("failed_units").over(run_window),
                "gained": bool_or("new").over(run_window),
            }
        )
        .filter(col("gained") & ~(col("absorbed") & col("new")))
        .select(*LOT_RUNS.columns, "absorbed")
    )
