"""Identify the lines, stations, products, shifts and lots with unusually low yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, rank, sqrt, struct, try_divide, when

from yieldline.functions.exact import Ratio
from yieldline.functions.measures import (
    explode_dimensions,
    or_all,
    roll_up_counts,
    sum_if,
    aggregate_counts,
)
from yieldline.model import Model
from yieldline.parameters import require_positive
from yieldline.plans.reports.yields import exact_yield
from yieldline.schema import FAILURE_MODES, LINES, LOTS, PLANTS, PRODUCTS, STATIONS

SEGMENTS = {
    "line": "line_code",
    "product": "product_code",
    "station": "station_code",
    "shift": "shift_name",
}


def weakest_segments(model: Model) -> DataFrame:
    """Return the line, product, station and shift with the lowest yield, including ties."""
    exploded_df = _segment_counts(model).select(
        "*", explode_dimensions(SEGMENTS, "dimension", "segment")
    )
    rank_window = Window.partitionBy("dimension").orderBy(exact_yield().sort_key())
    return (
        roll_up_counts(exploded_df.groupBy("dimension", "segment"))
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") == 1)
        .select(
            "dimension",
            "segment",
            "tested_units",
            exact_yield().percent().alias("yield_pct"),
        )
    )


def line_gap_breakdown(model: Model) -> DataFrame:
    """Compute the per-segment yield gap between each plant's highest- and lowest-yield lines."""
    dimensions = {name: column for name, column in SEGMENTS.items() if name != "line"}
    group_keys = ["plant_code", "dimension", "segment"]
    exploded_df = model.describe(_segment_counts(model), PLANTS).select(
        "*", explode_dimensions(dimensions, *group_keys[1:])
    )

    # Summing the segments of any single dimension gives the line total.
    line_window = Window.partitionBy("plant_code", "line_code", "dimension")
    line_yield = Ratio.of(
        F.sum("passed_units").over(line_window), F.sum("tested_units").over(line_window)
    )
    plant_window = Window.partitionBy("plant_code")
    is_weak_line, is_strong_line = (
        col("line_code") == col(column) for column in ("weak_line", "strong_line")
    )
    comparison_df = (
        roll_up_counts(exploded_df.groupBy(*group_keys, "line_code"))
        .withColumn("standing", struct(line_yield.sort_key(), "line_code"))
        .withColumn("weak_line", F.min("standing").over(plant_window)["line_code"])
        .withColumn("strong_line", F.max("standing").over(plant_window)["line_code"])
        .filter(is_weak_line != is_strong_line)
    )
    weak_yield, strong_yield = (
        Ratio.of(sum_if(condition, "passed_units"), sum_if(condition, "tested_units"))
        for condition in (is_weak_line, is_strong_line)
    )
    return comparison_df.groupBy(*group_keys, "weak_line", "strong_line").agg(
        sum_if(is_weak_line, "tested_units").alias("weak_units"),
        sum_if(is_strong_line, "tested_units").alias("strong_units"),
        (strong_yield - weak_yield).percent().alias("gap_pp"),
    )


def shift_yield_mix_adjusted(model: Model) -> DataFrame:
    """Compare each shift's observed failures with those expected from its line and station mix."""
    line_station_window = Window.partitionBy("line_id", "station_id")
    global_window = Window.partitionBy()
    line_station_rate, overall_rate = (
        F.sum("failed_units").over(window) / F.sum("tested_units").over(window)
        for window in (line_station_window, global_window)
    )
    counts = aggregate_counts(
        model.tests, "line_id", "station_id", "shift_name"
    ).withColumn("expected_failures", col("tested_units") * line_station_rate)
    return (
        roll_up_counts(
            counts.groupBy("shift_name"),
            ("tested_units", "failed_units", "expected_failures"),
        )
        .withColumn("failure_ratio", try_divide("failed_units", "expected_failures"))
        .withColumn("adjusted_defect_rate", col("failure_ratio") * overall_rate)
    )


def operator_yield_mix_adjusted(model: Model) -> DataFrame:
    """Compare each operator's failures with the baseline for the same line, station and shift.

    ``z_score`` gives excess failures in standard deviations, so small samples do not look extreme.
    """
    peer_keys = ["line_id", "station_id", "shift_name"]
    peer_window = Window.partitionBy(*peer_keys)
    baseline_rate = F.sum("failed_units").over(peer_window) / F.sum(
        "tested_units"
    ).over(peer_window)
    expected = col("tested_units") * col("defect_rate")
    failures = F.sum("failed_units")
    variance = F.sum(expected * (1 - col("defect_rate")))
    return (
        aggregate_counts(model.tests, "operator_code", *peer_keys)
        .withColumn("defect_rate", baseline_rate)
        .groupBy("operator_code")
        .agg(
            F.sum("tested_units").alias("tested_units"),
            failures.alias("failed_units"),
            F.sum(expected).alias("expected_failures"),
            try_divide(failures, F.sum(expected)).alias("failure_ratio"),
            try_divide(failures - F.sum(expected), sqrt(variance)).alias("z_score"),
        )
    )


def high_defect_combinations(
    model: Model, min_tests: int = 30, min_lift: float = 2
) -> DataFrame:
    """Find combinations of line, product, station and shift with a high defect rate.

    A combination qualifies when its rate is at least ``min_lift`` times the overall rate.
    """
    dimensions = list(SEGMENTS.values())
    cube = roll_up_counts(
        _segment_counts(model).cube(*dimensions), ("tested_units", "failed_units")
    )
    # The cube's maximum counts come from its grand total row, so they give the overall rate.
    global_window = Window.partitionBy()
    overall_rate = Ratio.of(
        *(
            F.max(column).over(global_window)
            for column in ("failed_units", "tested_units")
        )
    )
    lift = Ratio.of("failed_units", "tested_units") / overall_rate
    return (
        cube.filter(col("tested_units") >= min_tests)
        .withColumns(
            {"lift": lift.to_double(), "too_low": lift < Ratio.constant(min_lift)}
        )
        .filter(~col("too_low"))
        .dropna(how="all", subset=dimensions)
        .select(*map(or_all, dimensions), "tested_units", "failed_units", "lift")
    )


def worst_lots_per_product(
    model: Model, top: int = 3, min_tests: int = 20
) -> DataFrame:
    """Return each planned product's lowest-yield lots (with ties) and their top failure mode."""
    require_positive(top=top)
    mode_counts = model.describe(
        aggregate_counts(model.tests, "lot_id", "failure_mode_id"), FAILURE_MODES
    )
    mode_sort_key = when(
        isnotnull("failure_code") & (col("failed_units") > 0),
        struct(-col("failed_units"), "failure_code"),
    )
    lots = mode_counts.groupBy("lot_id").agg(
        F.sum("tested_units").alias("tested_units"),
        F.sum("passed_units").alias("passed_units"),
        F.min(mode_sort_key)["failure_code"].alias("top_failure_code"),
    )
    rank_window = Window.partitionBy("product_id").orderBy(exact_yield().sort_key())
    return (
        model.describe(lots.filter(col("tested_units") >= min_tests), LOTS, PRODUCTS)
        .select(
            "lot_code",
            "product_code",
            "tested_units",
            exact_yield().percent().alias("yield_pct"),
            rank().over(rank_window).alias("yield_rank"),
            "top_failure_code",
        )
        .filter(col("yield_rank") <= top)
    )


def _segment_counts(model: Model) -> DataFrame:
    """Aggregate counts by line, product, station and shift. Master data bounds the row count."""
    counts = aggregate_counts(
        model.tests, "line_id", "product_id", "station_id", "shift_name"
    )
    return model.describe(counts, LINES, PRODUCTS, STATIONS)
