"""Row numbers, running aggregates and trailing sums that scale to groups of any size.

A standard window processes each group in a single task. These operators split a group into chunks
that are processed in parallel, and propagate only the state a chunk needs from preceding chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from yieldline.functions.exact import integer_divide
from yieldline.sources.scratch import materialize

CHUNK_ROWS = 16_384


def with_range_partitions(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order``, adding partition ID ``_range`` and row ID ``_row``.

    ``_range`` is non-decreasing in ``order``, and ``_row`` is consecutive within a partition.
    Partition boundaries adapt to the data, which handles skewed keys and timestamps. The result is
    materialized because the boundaries are sampled and could change on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``. ``keys`` must be non-null."""
    sorted_df = with_range_partitions(df, *keys, *order)
    cumulative_window = Window.partitionBy(*keys).orderBy("_range")
    last_position = F.sum(count("*")).over(cumulative_window)
    offsets = sorted_df.groupBy(*keys, "_range").agg(
        (last_position - F.max("_row")).alias("_shift")
    )
    return sorted_df.join(materialize(offsets), [*keys, "_range"]).select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    values: Mapping[str, Column],
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add a running aggregate per key for each of ``values``, including rows tied in ``order``.

    ``chunk`` must be non-decreasing in ``order``. ``combine`` is ``sum``, ``min`` or ``max``.
    The aggregate of all preceding chunks is carried into each chunk as one extra leading row.
    """
    df = df.withColumns({**values, "_chunk": chunk, "_carried": lit(False)})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        df.groupBy(*keys, "_chunk")
        .agg(*(combine(name).alias(name) for name in values))
        .withColumns({name: combine(name).over(preceding_window) for name in values})
        .dropna(how="all", subset=list(values))
        .withColumn("_carried", lit(True))
    )
    running_window = Window.partitionBy(*keys, "_chunk").orderBy(
        desc("_carried"), *order
    )
    return (
        df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns({name: combine(name).over(running_window) for name in values})
        .filter(~col("_carried"))
        .drop("_chunk", "_carried")
    )


def with_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    window_size: int,
    output_col: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the ``window_size`` rows ending at each row.

    ``position_col`` comes from ``with_position``. The last rows of each chunk are replicated into
    the next. The sum is a difference of running totals, so its cost does not grow with
    ``window_size``.
    """
    chunk_rows = max(chunk_rows, window_size)
    source_chunk = integer_divide(col(position_col), chunk_rows)
    last_overlapping_chunk = integer_divide(
        col(position_col) + (window_size - 1), chunk_rows
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(position_col)
    return (
        df.withColumn("_chunk", explode(sequence(source_chunk, last_overlapping_chunk)))
        .withColumn(output_col, F.sum(value).over(chunk_window))
        .withColumn(
            output_col,
            col(output_col) - lag(output_col, window_size, 0).over(chunk_window),
        )
        .filter(col("_chunk") == source_chunk)
        .drop("_chunk")
    )
