"""First-pass yield by day, line, station and product.

Tests are aggregated by foreign key before the dimensions are joined. The fact table is therefore
scanned once, for only a few columns, and only partial aggregates are shuffled.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, try_divide

from yieldline.functions.dates import date_of_test, week_of_test
from yieldline.functions.exact import Ratio, mean_seconds, percent
from yieldline.functions.measures import (
    COUNTS,
    roll_up_counts,
    sum_if,
    aggregate_counts,
)
from yieldline.model import Model
from yieldline.operators.quantiles import quantile, with_ranks
from yieldline.schema import LINES, PLANTS, PRODUCTS, SECONDS_TYPE, STATIONS, TEST_TYPES

DAILY_KEY = ("test_date", "plant_code", "line_code", "product_code")
DAILY_INPUTS = ("line_id", "product_id", "tested_at", "outcome", "cycle_time_seconds")


def exact_yield() -> Ratio:
    """Return the exact ratio of passed to tested units for an aggregated row."""
    return Ratio.of("passed_units", "tested_units")


def aggregate_daily_tests(tests: DataFrame) -> DataFrame:
    """Aggregate counts by test date, line id and product id. Supports streaming input."""
    return aggregate_counts(tests, date_of_test(), "line_id", "product_id")


def join_dimension_codes(counts: DataFrame, model: Model) -> DataFrame:
    """Replace the ids in ``aggregate_daily_tests`` output with plant, line and product codes."""
    return model.describe(counts, LINES, PLANTS, PRODUCTS).select(*DAILY_KEY, *COUNTS)


def daily_counts(model: Model) -> DataFrame:
    """Return the additive counts used to build the daily summary."""
    return join_dimension_codes(aggregate_daily_tests(model.tests), model)


def with_daily_ratios(counts: DataFrame) -> DataFrame:
    """Add the rounded yield and mean cycle time to daily counts."""
    return counts.withColumns(
        {
            "first_pass_yield_pct": exact_yield().percent(),
            "avg_cycle_seconds": mean_seconds("cycle_seconds", "tested_units"),
        }
    )


def yield_daily(model: Model) -> DataFrame:
    """Compute yield and mean cycle time by plant, line and product for each day with tests."""
    return with_daily_ratios(daily_counts(model)).drop("cycle_seconds")


def yield_by_plant_line(model: Model) -> DataFrame:
    """Compute overall yield by plant and line *name*, lowest first.

    Lines with the same plant name and line name are combined.
    """
    line_counts = model.describe(
        aggregate_counts(model.tests, "line_id"), LINES, PLANTS
    )
    return (
        roll_up_counts(
            line_counts.groupBy("plant_name", "line_name"),
            ("tested_units", "passed_units"),
        )
        .withColumn("yield_pct", exact_yield().percent())
        .orderBy("yield_pct", "plant_name", "line_name")
    )


def yield_by_station(model: Model) -> DataFrame:
    """Compute yield by line and station for the tests included in the detail view."""
    tests = model.tests.join(model.lots, "lot_id", "left_semi")
    counts = aggregate_counts(tests, "line_id", "product_id", "station_id")
    enriched_counts = model.describe(counts, LINES, PLANTS, PRODUCTS, STATIONS)
    return (
        roll_up_counts(enriched_counts.groupBy("line_code", "station_code"))
        .withColumn("first_pass_yield_pct", exact_yield().percent())
        .drop("passed_units", "cycle_seconds")
    )


def lines_below_fleet(model: Model) -> DataFrame:
    """Return lines strictly below the pooled yield of all tests (not the mean of line yields)."""
    fleet_window = Window.partitionBy()
    fleet_yield = Ratio.of(
        F.sum("passed_units").over(fleet_window),
        F.sum("tested_units").over(fleet_window),
    )
    line_yield_pct = col("passed_units") * 100 / col("tested_units")
    return (
        model.describe(aggregate_counts(model.tests, "line_id"), LINES)
        .withColumn("below_fleet", exact_yield() < fleet_yield)
        .filter("below_fleet")
        .select("line_code", line_yield_pct.alias("line_yield_pct"))
        .orderBy("line_yield_pct", "line_code")
    )


def rank_lines(model: Model) -> DataFrame:
    """Rank lines by ascending yield. Lines with exactly equal yields share a ``worst_rank``."""
    rank_window = Window.orderBy(exact_yield().sort_key())
    return model.describe(
        aggregate_counts(model.tests, "line_id"), LINES, PLANTS
    ).select(
        "line_code",
        "plant_code",
        "tested_units",
        "passed_units",
        exact_yield().percent().alias("yield_pct"),
        rank().over(rank_window).alias("worst_rank"),
    )


def station_performance(model: Model, percentile: int = 95) -> DataFrame:
    """Compute volume, yield, mean cycle time and an exact cycle time percentile per station."""
    histogram = aggregate_counts(
        model.tests, "station_id", "cycle_time_seconds"
    ).withColumn("frequency", col("tested_units"))
    station_stats = (
        with_ranks(histogram, ["station_id"], "cycle_time_seconds")
        .groupBy("station_id")
        .agg(
            *(F.sum(name).alias(name) for name in COUNTS),
            quantile("cycle_time_seconds", percentile / 100).alias("tail_seconds"),
        )
    )
    return model.describe(station_stats, STATIONS).select(
        "station_code",
        "station_name",
        "test_type",
        "tested_units",
        "failed_units",
        percent("passed_units", "tested_units").alias("yield_pct"),
        mean_seconds("cycle_seconds", "tested_units").alias("avg_cycle_seconds"),
        F.round("tail_seconds", 2)
        .cast(SECONDS_TYPE)
        .alias(f"p{percentile}_cycle_seconds"),
    )


def rolled_throughput_yield(model: Model) -> DataFrame:
    """Compute each product's weekly yield per test type and probability of passing all three."""
    stage_yields = {}
    for test_type in TEST_TYPES:
        matches_type = col("test_type") == test_type
        stage_yields[f"{test_type.lower()}_yield"] = try_divide(
            sum_if(matches_type, "passed_units"), sum_if(matches_type, "tested_units")
        )
    weekly_counts = aggregate_counts(
        model.tests, "product_id", "station_id", week_of_test()
    )
    return (
        model.describe(weekly_counts, PRODUCTS, STATIONS)
        .groupBy("product_code", "week_start")
        .agg(
            F.sum("tested_units").alias("tested_units"),
            *(stage_yield.alias(name) for name, stage_yield in stage_yields.items()),
        )
        .withColumn("rolled_yield", prod(map(col, stage_yields)))
    )
