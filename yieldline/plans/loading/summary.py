"""The materialized daily yield summary, kept in sync by every job that modifies the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from yieldline.functions.measures import COUNTS, roll_up_counts
from yieldline.model import Model
from yieldline.operators.dedup import find_existing_keys
from yieldline.plans.loading.cleaning import accepted_tests
from yieldline.plans.reports.yields import (
    DAILY_INPUTS,
    DAILY_KEY,
    daily_counts,
    with_daily_ratios,
)
from yieldline.schema import PLANTS, SECONDS_TYPE, TESTS, Table
from yieldline.sources.scratch import materialize, scratch_scope
from yieldline.sources.warehouse import Warehouse, collect_partition_values

# The exact sum of cycle times is stored alongside the rounded mean, so that an incremental update
# gives the same result as a full recompute.
DAILY_SUMMARY = Table(
    "yield_daily",
    {
        "test_date": "date",
        "plant_code": "string",
        "line_code": "string",
        "product_code": "string",
        "tested_units": "bigint",
        "passed_units": "bigint",
        "failed_units": "bigint",
        "first_pass_yield_pct": "decimal(5,2)",
        "avg_cycle_seconds": SECONDS_TYPE,
        "added_units": "bigint",
        "cycle_seconds": "decimal(20,2)",
    },
    key=DAILY_KEY,
    month_of="test_date",
)

# The keys of tests that were added to the summary without being merged into the fact table.
SUMMARY_ONLY = Table("tests_only_in_summary", TESTS.narrowed(*TESTS.unique).columns)


def build_summary(warehouse: Warehouse, model: Model) -> None:
    """Compute and write the daily yield summary for all of the model's tests."""
    counts = daily_counts(model).withColumn("added_units", lit(0))
    warehouse.replace({DAILY_SUMMARY: with_daily_ratios(counts)})
    if warehouse.has(SUMMARY_ONLY):
        warehouse.replace({SUMMARY_ONLY: model.tests.limit(0)})


def rebuild_summary(warehouse: Warehouse, model: Model) -> None:
    """Rebuild the summary, if it exists, after the fact table has been overwritten."""
    if warehouse.has(DAILY_SUMMARY):
        build_summary(warehouse, model.replacing({TESTS: warehouse.read(TESTS)}))


def reassign_line_plants(warehouse: Warehouse, model: Model) -> None:
    """Update the summary, if it exists, with each line's current ``plant_code``."""
    if warehouse.has(DAILY_SUMMARY):
        plants = model.describe(model.lines, PLANTS).select("line_code", "plant_code")
        rows = (
            warehouse.read(DAILY_SUMMARY).drop("plant_code").join(plants, "line_code")
        )
        warehouse.rewrite({DAILY_SUMMARY: rows})


def add_export_to_summary(warehouse: Warehouse, raw: DataFrame, model: Model) -> None:
    """Add the tests that merging ``raw`` would insert to the summary, but not to the fact table.

    Their keys are recorded to avoid double counting units that are resent or merged later.
    """
    with scratch_scope(warehouse.spark):
        accepted = accepted_tests(raw, model).select(
            *SUMMARY_ONLY.columns, *DAILY_INPUTS
        )
        new_tests = materialize(
            _exclude_already_counted(
                warehouse, _exclude_matching_keys(materialize(accepted), model.tests)
            )
        )
        _apply_changes(warehouse, _counts(new_tests, model))
        warehouse.append({SUMMARY_ONLY: new_tests})


def update_summary(
    warehouse: Warehouse,
    model: Model,
    added: DataFrame,
    removed: DataFrame | None = None,
) -> None:
    """Incrementally update the summary, if it exists, for added and removed tests.

    Only the affected groups are recomputed, from their stored counts rather than from historical
    tests. Groups with no remaining tests are deleted.
    """
    if not warehouse.has(DAILY_SUMMARY):
        return
    deltas = _counts(_exclude_already_counted(warehouse, added), model)
    if removed is not None:
        negated = {name: -col(name) for name in COUNTS} | {"added_units": lit(0)}
        deltas = deltas.unionByName(_counts(removed, model).withColumns(negated))
    _apply_changes(warehouse, deltas)


def _counts(tests: DataFrame, model: Model) -> DataFrame:
    counts = daily_counts(model.replacing({TESTS: tests}))
    return counts.withColumn("added_units", col("tested_units"))


def _apply_changes(warehouse: Warehouse, deltas: DataFrame) -> None:
    count_columns = (*COUNTS, "added_units")
    with scratch_scope(warehouse.spark):
        deltas = materialize(deltas)
        months = collect_partition_values(DAILY_SUMMARY, deltas)
        existing = warehouse.read(DAILY_SUMMARY, months).join(
            deltas, list(DAILY_KEY), "left_semi"
        )
        combined = deltas.unionByName(existing.select(*DAILY_KEY, *count_columns))
        updated = with_daily_ratios(
            roll_up_counts(combined.groupBy(*DAILY_KEY), count_columns)
        )
        warehouse.upsert(DAILY_SUMMARY, updated, delete_when=col("tested_units") == 0)


def _exclude_already_counted(warehouse: Warehouse, tests: DataFrame) -> DataFrame:
    return (
        _exclude_matching_keys(tests, warehouse.read(SUMMARY_ONLY))
        if warehouse.has(SUMMARY_ONLY)
        else tests
    )


def _exclude_matching_keys(tests: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the tests whose serial number and row number are both absent from ``existing``."""
    new_tests = tests
    for key in TESTS.unique:
        new_tests = new_tests.join(
            find_existing_keys(tests, existing, key), key, "left_anti"
        )
    return new_tests
