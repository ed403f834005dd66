"""Base counts used by every report, and the dashboard measures derived from them.

Counts are additive across groups, but ratios are not. Reports therefore call ``aggregate_counts``
first, use ``roll_up_counts`` if they need a coarser grain, and compute ratios last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

# Labels for a rolled-up dimension and for a missing value.
ALL = "(all)"
BLANK = "(blank)"

COUNTS = ("tested_units", "passed_units", "failed_units", "cycle_seconds")
COUNTS_WITH_TARGET = (*COUNTS, "on_target_units")

MEASURES: dict[str, Callable[[], Column]] = {
    "total_tests": lambda: col("tested_units"),
    "passed_units": lambda: col("passed_units"),
    "failed_units": lambda: col("failed_units"),
    "first_pass_yield": lambda: try_divide("passed_units", "tested_units"),
    "defect_rate": lambda: try_divide("failed_units", "tested_units"),
    "average_cycle_time": lambda: try_divide(
        col("cycle_seconds").cast("double"), "tested_units"
    ),
    "cycle_target_attainment": lambda: try_divide("on_target_units", "tested_units"),
}


def is_passed() -> Column:
    """Return whether a test passed."""
    return col("outcome") == "PASS"


def is_failed() -> Column:
    """Return whether a test failed."""
    return col("outcome") == "FAIL"


def is_on_target() -> Column:
    """Return whether a test's cycle time is at or below its product's target."""
    return col("cycle_time_seconds") <= col("target_cycle_seconds")


def measurement_and_limits() -> tuple[Column, Column, Column]:
    """Return the measurement, lower spec limit and upper spec limit columns, all nullable."""
    return col("measurement_value"), col("lower_spec_limit"), col("upper_spec_limit")


def aggregate_counts(tests_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count units by outcome per group, adding cycle time aggregates if their inputs are present.

    Spark prunes aggregates that a report does not use and skips reading their input columns.
    """
    return tests_df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in count_expressions(tests_df).items())
    )


def count_expressions(tests_df: DataFrame) -> dict[str, Column]:
    """Return the aggregate expressions for ``aggregate_counts``, keyed by output column."""
    agg_exprs = {
        "tested_units": count("*"),
        "passed_units": count_if(is_passed()),
        "failed_units": count_if(is_failed()),
    }
    if "cycle_time_seconds" in tests_df.columns:
        agg_exprs["cycle_seconds"] = F.sum("cycle_time_seconds")
    if "target_cycle_seconds" in tests_df.columns:
        agg_exprs["on_target_units"] = count_if(is_on_target())
    return agg_exprs


def roll_up_counts(
    grouped: GroupedData, count_cols: tuple[str, ...] = COUNTS
) -> DataFrame:
    """Sum pre-aggregated counts to the coarser grain of ``grouped``."""
    return grouped.agg(*(F.sum(name).alias(name) for name in count_cols))


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(count_col)).otherwise(0))


def measure_columns(*measures: Column | str) -> list[Column]:
    """Build measures over aggregated counts from names or expressions, defaulting to all seven.

    Rates are unrounded fractions, and are null when the denominator is zero.
    """
    return [
        MEASURES[m]().alias(m) if isinstance(m, str) else m
        for m in measures or MEASURES
    ]


def or_all(name: str) -> Column:
    """Return a cube dimension as a string, replacing the nulls in subtotal rows with ``(all)``."""
    return coalesce(col(name).cast("string"), lit(ALL)).alias(name)


def explode_dimensions(
    dimensions: dict[str, Column | str], name: str, value: str
) -> Column:
    """Unpivot to one row per dimension, with output columns named by ``name`` and ``value``."""
    entries = [
        struct(lit(dimension), column) for dimension, column in dimensions.items()
    ]
    entry_schema = f"struct<{name}:string,{value}:string>"
    return inline(array(*(entry.cast(entry_schema) for entry in entries)))
