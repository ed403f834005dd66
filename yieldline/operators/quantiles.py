"""Exact, interpolated quantiles from a histogram.

A histogram has one row per group and distinct value, with the value's ``frequency``. Spark builds
it with map-side aggregation, so raw rows are not shuffled and no group has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit, zeroifnull

from yieldline.functions.exact import to_exact_decimal
from yieldline.sources.scratch import materialize


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Add ``rows_below``, the count of rows with a lower value, and ``rows_total``, the group size.

    Each group's distinct values are processed in a single task. This suits low-cardinality values,
    such as seconds with two decimals; otherwise use ``ranks_near_quantile``.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "rows_below": zeroifnull(F.sum("frequency").over(preceding_window)),
            "rows_total": F.sum("frequency").over(group_window),
        }
    )


def ranks_near_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, fraction: float, band_width: int
) -> DataFrame:
    """Build the ranked histogram around one quantile of a high-cardinality column.

    The first pass buckets the values into bands and finds the bands that contain the quantile.
    The second computes per-value frequencies for those bands only.
    """
    df = df.withColumn("_band", floor(col(value_col) / band_width))
    bands = df.groupBy(*keys, "_band").agg(count("*").alias("frequency"))
    bands = materialize(
        with_ranks(bands, keys, "_band")
        .filter(_interpolation_weight(fraction) > 0)
        .select(*keys, "_band", "rows_below", "rows_total")
    )
    cumulative_frequency = F.sum("frequency").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        df.join(bands, [*keys, "_band"])
        .groupBy(*bands.columns, value_col)
        .agg(count("*").alias("frequency"))
        .withColumn(
            "rows_below", col("rows_below") + cumulative_frequency - col("frequency")
        )
        .drop("_band")
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate expression for the ``fraction`` quantile of a ranked histogram.

    The quantile is the value at position ``fraction`` * (n - 1), interpolated linearly between
    adjacent values using decimal arithmetic.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {fraction}")
    return F.sum(col(value_col) * _interpolation_weight(fraction))


def _interpolation_weight(fraction: float) -> Column:
    """Return a histogram row's weight: the overlap of its ranks with [position, position + 1)."""
    position = to_exact_decimal(fraction) * (col("rows_total") - 1)
    start = greatest(col("rows_below"), position)
    end = least(col("rows_below") + col("frequency"), position + 1)
    return greatest(end - start, lit(0)).cast("decimal(7,6)")
