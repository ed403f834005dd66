"""Duplicate and retest analysis by serial number.

Placeholder serial numbers can cause heavy skew, so a unit's history is never sorted or collected.
It is reduced with min and max aggregates, which Spark combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    struct,
    when,
)

from yieldline.functions.exact import percent
from yieldline.functions.measures import is_failed, is_passed
from yieldline.functions.text import hash_prefixed_key
from yieldline.model import Model
from yieldline.operators.dedup import rank_copies
from yieldline.plans.loading.parsing import select_test_attempts, parsed


def rank_duplicates(raw_results: DataFrame) -> DataFrame:
    """Rank each serial number's rows by arrival, not test time. Rank 1 counts as the first pass."""
    ranked = rank_copies(
        raw_results.select("raw_id", parsed("serial_number")), "serial_number", "raw_id"
    )
    return ranked.withColumnsRenamed(
        {"rank": "duplicate_rank", "first_id": "first_raw_id", "copies": "serial_rows"}
    )


def first_pass_order_audit(raw_results: DataFrame) -> DataFrame:
    """Find units whose first record to arrive is not their earliest test, and report both."""
    fields = ("raw_id", "tested_at", "outcome")
    units = (
        select_test_attempts(raw_results, "raw_id")
        .groupBy(hash_prefixed_key("serial_number"))
        .agg(
            F.min(struct(*fields)).alias("arrived"),
            F.min(struct("tested_at", "raw_id", "outcome")).alias("earliest"),
        )
    )
    return units.filter(col("arrived.raw_id") != col("earliest.raw_id")).select(
        "serial_number",
        *(
            col(attempt_col)[f].alias(f"{attempt_col}_{f}")
            for attempt_col in ("arrived", "earliest")
            for f in fields
        ),
        (col("arrived.outcome") != col("earliest.outcome")).alias("outcome_differs"),
    )


def retest_recovery(raw_results: DataFrame, model: Model) -> DataFrame:
    """Compare first-pass and final yield per product.

    Each unit is attributed to the product of its first test. Duplicate records of an attempt count
    once, using the lowest ``raw_id``.
    """
    # The maximum of this key is the latest attempt, with ties broken by earliest arrival.
    latest_attempt_key = struct("tested_at", bitwise_not("raw_id").alias("earliness"))
    units = (
        select_test_attempts(raw_results, "raw_id", "product_code")
        .groupBy(hash_prefixed_key("serial_number"))
        .agg(
            F.min(struct("tested_at", "raw_id", "outcome", "product_code")).alias(
                "first"
            ),
            F.max(when(is_passed(), latest_attempt_key)).alias("last_pass"),
            F.max(when(is_failed(), latest_attempt_key)).alias("last_fail"),
        )
    )
    last_pass = _attempt_sort_key("last_pass")
    last_fail = _attempt_sort_key("last_fail")
    has_both_outcomes = isnotnull("last_pass") & isnotnull("last_fail")
    has_later_attempt = greatest(last_pass, last_fail)["at"] > col("first.tested_at")
    passed_first = col("first.outcome") == "PASS"
    passed_last = last_pass > last_fail
    return (
        units.groupBy(col("first.product_code").alias("product_code"))
        .agg(
            count("*").alias("units"),
            count_if(has_both_outcomes | has_later_attempt).alias("retested_units"),
            count_if(passed_first).alias("first_pass_units"),
            count_if(~passed_first & passed_last).alias("recovered_units"),
            count_if(passed_last).alias("final_pass_units"),
        )
        .join(model.products, "product_code", "left_semi")
        .withColumn("final_yield_pct", percent("final_pass_units", "units"))
    )


def _attempt_sort_key(attempt_col: str) -> Column:
    """Build a key that sorts attempts by test time, then arrival. Null attempts sort first."""
    raw_id = bitwise_not(col(attempt_col)["earliness"])
    return struct(col(attempt_col)["tested_at"].alias("at"), raw_id.alias("raw_id"))
