"""Validation of the stored model against constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit

from yieldline.functions.measures import is_failed, is_passed
from yieldline.functions.text import lookup
from yieldline.model import Model
from yieldline.operators.checks import (
    any_of,
    count_orphans,
    key_values,
    compute_metrics,
    find_duplicate_keys,
    union_by_name,
    check_bounds,
)
from yieldline.plans.loading.cleaning import outcome_mode_mismatch
from yieldline.schema import (
    FAILURE_MODES,
    LINES,
    LOTS,
    MAX_LENGTHS,
    MODEL_TABLES,
    OUTCOMES,
    PLANTS,
    PRODUCTS,
    SHIFTS,
    STATIONS,
    TEST_TYPES,
    TESTS,
    Table,
)

_UNBOUNDED_COUNT = (0, 2**63 - 1)

# Foreign keys by check name. Each entry is checked in a single pass. A test's lot key is checked
# separately, because including it would give nearly as many distinct key combinations as tests.
_FOREIGN_KEYS = (
    (TESTS, {"test_lot": LOTS}),
    (
        TESTS,
        {
            "test_line": LINES,
            "test_product": PRODUCTS,
            "test_station": STATIONS,
            "test_failure_mode": FAILURE_MODES,
        },
    ),
    (LOTS, {"lot_line": LINES, "lot_product": PRODUCTS}),
    (LINES, {"line_plant": PLANTS}),
)


def validate_model(
    model: Model,
    row_bounds: tuple[int, int] | None = None,
    tables: Sequence[Table] = MODEL_TABLES,
) -> DataFrame:
    """Check the test row count, outcome consistency and the foreign keys of ``tables``."""
    metrics = {
        "row_count": count("*"),
        "outcome_consistency": count_if(outcome_mode_mismatch()),
    }
    observations = union_by_name(
        compute_metrics(model.tests, metrics), *_orphan_counts(model, tables)
    )
    return check_bounds(observations, {"row_count": row_bounds or _UNBOUNDED_COUNT})


def check_references(model: Model, tables: Sequence[Table]) -> DataFrame:
    """Check only the foreign keys of ``tables``. This can run before any tests are loaded."""
    return check_bounds(union_by_name(*_orphan_counts(model, tables)), {})


def check_constraints(
    model: Model,
    tables: Sequence[Table] = MODEL_TABLES,
    proven_keys: Sequence[str] = (),
) -> DataFrame:
    """Check each table for duplicate keys and not-null, length or domain violations.

    Dimension keys are compared as strings in a single pass. Test keys have high cardinality, so
    each is shuffled separately in its native type. Uniqueness checks skip ``proven_keys``.
    """
    key_dfs = []
    duplicate_metrics = {}
    observations = []
    for table in tables:
        key_names = (
            key for key in (*table.key, *table.unique) if key not in proven_keys
        )
        keys = {f"{table.name}_unique_{key}": col(key) for key in key_names}
        if table is TESTS:
            for name, key in keys.items():
                key_counts = model.tests.filter(key.isNotNull()).groupBy(key).count()
                observations.append(
                    compute_metrics(key_counts, {name: count_if(col("count") > 1)})
                )
        else:
            key_dfs.append(key_values(model[table], keys))
            duplicate_metrics.update(
                {name: count_if(col("key_name") == name) for name in keys}
            )
        violation_metrics = {
            f"{table.name}_{n}": count_if(rule)
            for n, rule in _value_rules(table).items()
        }
        observations.append(compute_metrics(model[table], violation_metrics))
    if key_dfs:
        observations.insert(
            0,
            compute_metrics(
                find_duplicate_keys(union_by_name(*key_dfs)), duplicate_metrics
            ),
        )
    return check_bounds(union_by_name(*observations), {})


def check_reconciliation(
    raw_df: DataFrame, tests: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Check that each id occurs once in the raw data and once across ``tests`` and ``rejects``."""
    signed_counts = union_by_name(
        raw_df.select("raw_id", lit(1).alias("amount")),
        tests.select(col("test_result_id").alias("raw_id"), lit(-1).alias("amount")),
        rejects.select("raw_id", lit(-1).alias("amount")),
    )
    is_reconciled = (F.sum("amount") == 0) & (count("*") == 2)
    id_status = signed_counts.groupBy("raw_id").agg(is_reconciled.alias("settled"))
    return check_bounds(
        compute_metrics(id_status, {"unaccounted_rows": count_if(~col("settled"))}), {}
    )


def check_expected_counts(
    raw_df: DataFrame, tests: DataFrame, expected: Mapping[str, int]
) -> DataFrame:
    """Compare a load's raw, clean, rejected, pass and fail row counts with expected values."""
    clean_counts = tests.agg(
        count("*").alias("clean_rows"),
        count_if(is_passed()).alias("pass_rows"),
        count_if(is_failed()).alias("fail_rows"),
    )
    return (
        clean_counts.withColumn("raw_rows", raw_df.agg(count("*")).scalar())
        .withColumn("rejected_rows", col("raw_rows") - col("clean_rows"))
        .unpivot([], list(expected), "check_name", "observed")
        .withColumn("expected", lookup(col("check_name"), expected, "bigint"))
        .withColumn("passed", col("observed") == col("expected"))
    )


def _orphan_counts(model: Model, tables: Sequence[Table]) -> list[DataFrame]:
    return [
        count_orphans(
            model[child], {name: (model[p], p.key[0]) for name, p in parents.items()}
        )
        for child, parents in _FOREIGN_KEYS
        if child in tables
    ]


def _value_rules(table: Table) -> dict[str, Column]:
    """Return predicates that match invalid rows of ``table``, keyed by rule name."""
    missing = [isnull(name) for name in table.columns if name not in table.optional]
    too_long = [length(n) > MAX_LENGTHS[n] for n in table.columns if n in MAX_LENGTHS]
    rules = {"required": any_of(missing), "length": any_of(too_long)}
    if table is PRODUCTS:
        rules["target_cycle"] = col("target_cycle_seconds") <= 0
    if table is STATIONS:
        rules["test_type"] = ~col("test_type").isin(*TEST_TYPES)
    if table is TESTS:
        rules["shift"] = ~col("shift_name").isin(*SHIFTS)
        rules["outcome"] = ~col("outcome").isin(*OUTCOMES)
        rules["cycle_time"] = col("cycle_time_seconds") <= 0
        rules["spec_limits"] = col("lower_spec_limit") > col("upper_spec_limit")
    return rules
