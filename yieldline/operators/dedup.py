"""Deduplicate, flag and rank rows that share a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from yieldline.functions.text import hash_prefixed_key
from yieldline.operators.ordering import with_range_partitions


def keep_first(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the first row for each key, ordered by ``order_col``.

    Spark applies a filter on ``row_number`` before the shuffle as well as after it, so a hot key
    shuffles only one row per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(hash_prefixed_key(key)).orderBy(order_col)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def flag_duplicates(
    df: DataFrame,
    key: str,
    id_col: str,
    flag_col: str,
    is_eligible: Column,
    existing_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if a row's key occurs with a lower id or in ``existing_keys_df``.

    Only rows matching ``is_eligible`` are considered. First occurrences are joined back on the
    unique ``id_col`` rather than the key, so a hot key cannot skew the join. They are nearly as
    numerous as the input rows, so they are never broadcast.
    """
    first_ids_df = df.filter(is_eligible).groupBy(key).agg(F.min(id_col).alias(id_col))
    if existing_keys_df is not None:
        first_ids_df = first_ids_df.join(existing_keys_df, key, "left_anti")
    return (
        df.join(
            first_ids_df.select(id_col, lit(True).alias("_won")).hint("merge"),
            id_col,
            "left",
        )
        .withColumn(flag_col, is_eligible & col("_won").isNull())
        .drop("_won")
    )


def find_existing_keys(df: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Return the keys of ``df`` that exist in ``history_df``, which may be far larger.

    With this join order, Spark can broadcast the keys of a small batch and only scan the
    history. An anti join against the whole history would shuffle all of it.
    """
    return history_df.select(key).join(df.select(key).distinct(), key, "left_semi")


def rank_copies(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Rank the rows of each key by the unique ``id_col``, treating null as a regular key.

    Returns the two columns with ``rank``, the key's ``first_id`` and its row count as ``copies``.
    Rows are ranked within sorted range partitions of equal size. If a key spans several, each gets
    one extra row that summarizes the key's rows in the others. A hot key therefore sends only one
    row per range to a single task, however sparse its ids are.
    """
    df = with_range_partitions(df.select(key, id_col), key, id_col).drop("_row")
    key_window = Window.partitionBy(key)
    row_count = col("_size")
    range_summary_df = (
        df.groupBy(key, "_range")
        .agg(count("*").alias("_size"), F.min(id_col).alias("_lowest"))
        .select(
            key,
            "_range",
            (F.sum(row_count).over(key_window.orderBy("_range")) - row_count).alias(
                "_before"
            ),
            (F.sum(row_count).over(key_window) - row_count).alias("_elsewhere"),
            F.min("_lowest").over(key_window).alias("_first"),
        )
        .filter(col("_elsewhere") > 0)
    )
    running_window = Window.partitionBy(key, "_range").orderBy(
        col(id_col).asc_nulls_first()
    )
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    one = lit(1)
    return (
        df.unionByName(range_summary_df, allowMissingColumns=True)
        .select(
            id_col,
            key,
            F.sum(coalesce("_before", one)).over(running_window).alias("rank"),
            F.min(coalesce("_first", id_col)).over(unbounded_window).alias("first_id"),
            F.sum(coalesce("_elsewhere", one)).over(unbounded_window).alias("copies"),
        )
        .filter(col(id_col).isNotNull())
    )


def deduplicate_and_flag_conflicts(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Drop exact duplicates, and set ``conflicting`` on distinct rows that still share a key."""
    version_count = count("*").over(Window.partitionBy(*key_cols))
    return df.distinct().withColumn("conflicting", version_count > 1)
