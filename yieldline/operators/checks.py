"""Constraint checks as DataFrames: duplicate keys, orphan rows, rule violations and bounds.

The counting operators all return ``check_name`` and ``observed``, so their results can be unioned
into one report and evaluated together.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull


class CheckFailed(Exception):
    """Raised to abort a job whose data failed a check."""


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def compute_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Return one row per named aggregate, all computed in a single pass. Null results become 0."""
    metrics_df = df.agg(
        *(zeroifnull(expr).alias(name) for name, expr in metrics.items())
    )
    return metrics_df.unpivot([], list(metrics), "check_name", "observed")


def count_orphans(
    child_df: DataFrame, parents: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """For each named (parent, key), count child rows whose non-null key is missing from the parent.

    The child is pre-aggregated by its foreign keys, so only distinct combinations are joined.
    """
    foreign_keys = [key for _, key in parents.values()]
    counts_df = child_df.groupBy(foreign_keys).count()
    orphan_counts = {}
    for name, (parent_df, key) in parents.items():
        parent_keys_df = parent_df.select(key, lit(True).alias(name)).distinct()
        counts_df = counts_df.join(parent_keys_df, key, "left")
        orphan_counts[name] = F.sum(
            when(col(key).isNotNull() & isnull(name), col("count"))
        )
    return compute_metrics(counts_df, orphan_counts)


def key_values(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Unpivot ``keys`` into ``key_name`` and string ``key_value`` columns, dropping nulls."""
    string_keys_df = df.select(
        *(key.cast("string").alias(name) for name, key in keys.items())
    )
    return string_keys_df.unpivot([], list(keys), "key_name", "key_value").dropna()


def find_duplicate_keys(key_values_df: DataFrame) -> DataFrame:
    """Return the ``key_values`` rows that occur more than once, with their ``row_count``."""
    counts_df = key_values_df.groupBy("key_name", "key_value").agg(
        count("*").alias("row_count")
    )
    return counts_df.filter(col("row_count") > 1)


def check_bounds(
    metrics_df: DataFrame, bounds: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Add ``expected_min``, ``expected_max`` and ``passed``. Checks without bounds expect 0."""
    min_col = max_col = lit(0).cast("bigint")
    for name, (lower, upper) in bounds.items():
        is_check = col("check_name") == name
        min_col = when(is_check, lower).otherwise(min_col)
        max_col = when(is_check, upper).otherwise(max_col)
    return metrics_df.withColumns(
        {
            "expected_min": min_col,
            "expected_max": max_col,
            "passed": col("observed").between(min_col, max_col),
        }
    )


def require_passed(checks_df: DataFrame) -> None:
    """Raise ``CheckFailed`` if any check's ``passed`` is false or null, listing every failure."""
    failed_checks = (
        checks_df.filter(~col("passed").eqNullSafe(True)).drop("passed").collect()
    )
    if failed_checks:
        details = (
            ", ".join(f"{k}={v}" for k, v in row.asDict().items())
            for row in failed_checks
        )
        raise CheckFailed("failed checks: " + "; ".join(sorted(details)))
