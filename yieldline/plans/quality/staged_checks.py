"""Checks that detect data quality problems in staged data before it is loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, trim

from yieldline.functions.text import clean_code
from yieldline.model import Model
from yieldline.operators.checks import key_values, find_duplicate_keys, union_by_name
from yieldline.plans.loading.cleaning import LOOKUPS, dimension_codes, validation_rules
from yieldline.plans.loading.parsing import parsed, select_parsed
from yieldline.schema import (
    EXPORT_FIELDS,
    LINES,
    MAX_LENGTHS,
    PRODUCTS,
    RAW_RESULTS,
    STAGED_LOTS,
    TEST_TYPES,
    Table,
)

OPTIONAL_FIELDS = (
    "failure_code",
    "measurement_value_text",
    "lower_spec_limit_text",
    "upper_spec_limit_text",
)

# Maps each domain rule for raw rows to its rejection reason in the cleaning step.
_RULE_REJECTION_REASONS = {
    "shift": "invalid_shift",
    "outcome": "invalid_outcome",
    "cycle_time": "invalid_cycle_time",
    "spec_limits": "inverted_spec_limits",
    "outcome_mode": "outcome_mode_mismatch",
}


def check_unique_keys(raw_df: DataFrame, staged_lots: DataFrame) -> DataFrame:
    """Find duplicate serial numbers, row numbers and lot codes after normalization."""
    export_keys = {
        name: parsed(name) for name in ("serial_number", "source_row_number")
    }
    lot_keys = {"lot_code": clean_code("lot_code")}
    return find_duplicate_keys(
        union_by_name(
            key_values(raw_df, export_keys), key_values(staged_lots, lot_keys)
        )
    )


def check_required_and_length(raw_df: DataFrame) -> DataFrame:
    """Profile nulls, blanks and lengths of trimmed export fields in one pass, without shuffling rows."""
    lengths = raw_df.select(
        *(F.length(trim(name)).alias(name) for name in EXPORT_FIELDS)
    )
    passes_null_check = col("column_name").isin(*OPTIONAL_FIELDS) | (
        col("null_rows") == 0
    )
    return (
        lengths.agg(array(*map(_length_profile, EXPORT_FIELDS)).alias("profiles"))
        .select(inline("profiles"))
        .withColumn("passed", passes_null_check & (col("too_long_rows") == 0))
    )


def check_domain_rules(raw_df: DataFrame, model: Model) -> DataFrame:
    """Count domain rule violations in raw rows (including duplicates), stations and products."""
    fields = ("shift_name", "outcome", "failure_code", "cycle_time_seconds")
    parsed_df = select_parsed(raw_df, *fields, "lower_spec_limit", "upper_spec_limit")
    rejection_conditions = validation_rules()
    return union_by_name(
        _count_violations(
            parsed_df.join(model.failure_modes, "failure_code", "left"),
            {
                rule: rejection_conditions[reason]
                for rule, reason in _RULE_REJECTION_REASONS.items()
            },
        ),
        _count_violations(
            model.stations, {"test_type": ~col("test_type").isin(*TEST_TYPES)}
        ),
        _count_violations(
            model.products, {"target_cycle": col("target_cycle_seconds") <= 0}
        ),
    ).withColumn("passed", col("violations") == 0)


def check_orphan_codes(
    raw_df: DataFrame, staged_lots: DataFrame, model: Model
) -> DataFrame:
    """Return staged codes missing from the stored dimensions, with the row count for each."""
    staged_codes = union_by_name(
        _count_staged_codes(raw_df, RAW_RESULTS, LOOKUPS),
        _count_staged_codes(staged_lots, STAGED_LOTS, (LINES, PRODUCTS)),
    )
    return (
        staged_codes.join(
            dimension_codes(model), ["key_name", "key_value"], "left_anti"
        )
        .select("source_table", "key_name", "key_value", "count")
        .toDF("source_table", "column_name", "code", "row_count")
    )


def _length_profile(name: str) -> Column:
    length = col(name)
    too_long = length > MAX_LENGTHS[name] if name in MAX_LENGTHS else lit(False)
    return struct(
        lit(name).alias("column_name"),
        (count("*") - count(length)).alias("null_rows"),
        count_if(length == 0).alias("blank_rows"),
        count_if(too_long).alias("too_long_rows"),
        F.max(length).alias("max_length"),
    )


def _count_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    counts = (
        count_if(condition).alias(name)
        for name, condition in violation_conditions.items()
    )
    return (
        df.agg(count("*").alias("checked_rows"), *counts)
        .unpivot("checked_rows", list(violation_conditions), "check_name", "violations")
        .select("check_name", "checked_rows", "violations")
    )


def _count_staged_codes(
    df: DataFrame, source: Table, dimensions: Sequence[Table]
) -> DataFrame:
    codes = {
        name: clean_code(name) for dimension in dimensions for name in dimension.unique
    }
    counts = key_values(df, codes).groupBy("key_name", "key_value").count()
    return counts.filter(col("key_value") != "").withColumn(
        "source_table", lit(source.name)
    )
