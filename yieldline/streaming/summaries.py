"""Summaries maintained by Spark's streaming aggregation as tests arrive.

Each micro-batch emits the new totals of the groups it updated, which are upserted into the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from yieldline.functions.exact import to_exact_decimal
from yieldline.functions.measures import measure_columns, aggregate_counts
from yieldline.model import Model
from yieldline.plans.loading.summary import DAILY_SUMMARY
from yieldline.plans.reports.yields import (
    DAILY_INPUTS,
    join_dimension_codes,
    aggregate_daily_tests,
    with_daily_ratios,
)
from yieldline.schema import STATIONS, TESTS, Table
from yieldline.sources.warehouse import Warehouse
from yieldline.streaming.runner import create_warehouse_writer

YIELD_INPUT = TESTS.narrowed(*DAILY_INPUTS)
ALERT_INPUT = TESTS.narrowed("station_id", "tested_at", "outcome")

ALERTS = Table(
    "station_alerts",
    {
        "station_code": "string",
        "window_start": "timestamp_ntz",
        "tested_units": "bigint",
        "failed_units": "bigint",
        "defect_rate": "double",
    },
    key=("station_code", "window_start"),
    month_of="window_start",
)


def yield_daily(
    warehouse: Warehouse, tests: DataFrame, model: Model
) -> DataStreamWriter:
    """Maintain the daily yield summary from a stream of tests."""

    def upsert_summary(snapshot: Warehouse, daily_totals: DataFrame) -> None:
        counts = join_dimension_codes(daily_totals, model).withColumn(
            "added_units", col("tested_units")
        )
        snapshot.upsert(DAILY_SUMMARY, with_daily_ratios(counts))

    return create_warehouse_writer(
        aggregate_daily_tests(tests), warehouse, DAILY_SUMMARY, upsert_summary
    )


def station_alerts(
    warehouse: Warehouse,
    tests: DataFrame,
    model: Model,
    min_failures: int = 3,
    min_share: float = 0.15,
    window_hours: int = 8,
    slide_hours: int = 2,
) -> DataStreamWriter:
    """Maintain a table of the sliding windows in which a station reaches both failure thresholds.

    An alert is deleted when late-arriving passes bring its defect rate back below ``min_share``.
    """
    threshold = greatest(
        lit(min_failures), to_exact_decimal(min_share) * col("tested_units")
    )

    def upsert_alerts(snapshot: Warehouse, window_counts: DataFrame) -> None:
        # Failure counts never decrease, so a window below min_failures has no alert to delete.
        window_counts = window_counts.filter(col("failed_units") >= min_failures)
        changes = model.describe(window_counts, STATIONS).select(
            "station_code",
            col("window.start").alias("window_start"),
            "tested_units",
            *measure_columns("failed_units", "defect_rate"),
        )
        snapshot.upsert(ALERTS, changes, delete_when=col("failed_units") < threshold)

    window = F.window("tested_at", f"{window_hours} hours", f"{slide_hours} hours")
    window_counts = aggregate_counts(tests, "station_id", window)
    return create_warehouse_writer(window_counts, warehouse, ALERTS, upsert_alerts)
