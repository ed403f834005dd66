"""Group lots that share units, so that a quality hold on one can be applied to all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number

from yieldline.model import Model
from yieldline.operators.components import connected_components
from yieldline.plans.loading.parsing import select_parsed
from yieldline.sources.scratch import materialize


def build_lot_edges(raw_results: DataFrame, model: Model, max_lots: int) -> DataFrame:
    """Build edges between each unit's lowest lot id (``a``) and each of its lots (``b``).

    A serial number in more than ``max_lots`` lots is treated as a placeholder and produces no
    edges. Only ``max_lots + 1`` rows are needed to detect this, so Spark can avoid shuffling the
    rest of that serial number's rows to a single task.
    """
    serial_lots = (
        select_parsed(raw_results, "serial_number", "lot_code")
        .filter(col("serial_number") != "")
        .join(model.lots, "lot_code")
        .select("serial_number", "lot_id")
        .distinct()
    )
    serial_window = Window.partitionBy("serial_number").orderBy("lot_id")
    full_window = serial_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        serial_lots.withColumn("lot_no", row_number().over(serial_window))
        .filter(col("lot_no") <= max_lots + 1)
        .withColumns(
            {
                "lots": count("*").over(full_window),
                "a": F.min("lot_id").over(full_window),
            }
        )
        .filter(col("lots").between(2, max_lots))
        .select("a", col("lot_id").alias("b"))
    )


def linked_lot_groups(
    raw_results: DataFrame, model: Model, max_lots: int = 10
) -> DataFrame:
    """Return every lot with the lowest lot code and the size of its connected component."""
    components = connected_components(build_lot_edges(raw_results, model, max_lots))
    lot_components = materialize(
        model.lots.join(
            components.withColumnRenamed("node", "lot_id"), "lot_id", "left"
        ).select("lot_code", coalesce("component", "lot_id").alias("component"))
    )
    groups = lot_components.groupBy("component").agg(
        F.min("lot_code").alias("group_code"), count("*").alias("group_size")
    )
    return lot_components.join(materialize(groups), "component").drop("component")
