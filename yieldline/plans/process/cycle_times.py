"""Cycle time target attainment, percentiles and outliers.

Exact percentiles are computed from histograms. Cycle times have two decimal places, so histogram
cardinality stays low as the number of tests grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
)

from yieldline.functions.dates import week_of_test
from yieldline.functions.exact import to_exact_decimal, integer_divide
from yieldline.functions.measures import (
    ALL,
    measure_columns,
    is_on_target,
    or_all,
    sum_if,
    aggregate_counts,
)
from yieldline.model import Model
from yieldline.operators.quantiles import quantile, with_ranks
from yieldline.schema import PRODUCTS, STATIONS
from yieldline.sources.scratch import materialize

CYCLE_COLUMN = "cycle_time_seconds"
SETUP_KEYS = ["product_id", "station_id"]
PERCENTILES = {
    "p50_cycle_seconds": 0.5,
    "p95_cycle_seconds": 0.95,
    "p99_cycle_seconds": 0.99,
}

# Cycle bands are tenths of the target; out-of-range values are clamped to the outermost bands.
_LOWEST_BAND, _HIGHEST_BAND = 5, 20


def cycle_histogram(tests: DataFrame) -> DataFrame:
    """Count the ``frequency`` of each cycle time per product and station."""
    return tests.groupBy(*SETUP_KEYS, CYCLE_COLUMN).agg(count("*").alias("frequency"))


def cycle_target_calibration(model: Model) -> DataFrame:
    """Compare each product's target with its exact cycle percentiles, per station and overall."""
    group_cols = ["product_code", "station_code", "target_cycle_seconds"]
    histogram = model.describe(
        cycle_histogram(model.tests), PRODUCTS, STATIONS
    ).withColumn("station_code", explode(array("station_code", lit(ALL))))
    tested_units = F.sum("frequency")
    target = col("target_cycle_seconds")
    return (
        with_ranks(histogram, group_cols, CYCLE_COLUMN)
        .groupBy(*group_cols)
        .agg(
            tested_units.alias("tested_units"),
            (sum_if(is_on_target(), "frequency") / tested_units).alias("attainment"),
            *(
                quantile(CYCLE_COLUMN, q).cast("double").alias(name)
                for name, q in PERCENTILES.items()
            ),
        )
        .select(
            "product_code",
            "station_code",
            "tested_units",
            target,
            "attainment",
            *PERCENTILES,
        )
        .withColumn(
            "median_to_target", try_divide("p50_cycle_seconds", target.cast("double"))
        )
    )


def approx_cycle_percentiles(model: Model, rank_error: float = 0.0002) -> DataFrame:
    """Estimate weekly and overall cycle percentiles per station using bounded-memory sketches."""
    tests = model.tests.select(
        "station_id", week_of_test().alias("period"), CYCLE_COLUMN
    )
    estimates = percentile_approx(
        CYCLE_COLUMN, list(PERCENTILES.values()), round(1 / rank_error)
    )
    grouped = tests.groupingSets(
        [["station_id", "period"], ["station_id"]], "station_id", "period"
    )
    period_stats = grouped.agg(
        count("*").alias("tested_units"), estimates.alias("estimates")
    )
    return model.describe(period_stats, STATIONS).select(
        "station_code",
        or_all("period"),
        "tested_units",
        *(
            col("estimates")[index].alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )


def slow_cycle_defect_rate(model: Model) -> DataFrame:
    """Compute defect rates by station and cycle band. Band 10 starts at the product's target."""
    target = col("target_cycle_seconds")
    tenths = integer_divide(col(CYCLE_COLUMN) * 10, target)
    band = least(greatest(tenths, lit(_LOWEST_BAND)), lit(_HIGHEST_BAND)).cast("int")
    tests = model.describe(model.tests, PRODUCTS).filter(target > 0)
    band_counts = model.describe(
        aggregate_counts(tests, "station_id", band.alias("cycle_band")), STATIONS
    )
    station_total = F.sum("tested_units").over(Window.partitionBy("station_id"))
    return band_counts.select(
        "station_code",
        "cycle_band",
        "tested_units",
        *measure_columns("failed_units", "defect_rate"),
        (col("tested_units") / station_total).alias("share_of_station"),
    )


def cycle_time_outliers(
    model: Model, deviations: float = 5, min_tests: int = 10
) -> DataFrame:
    """Find tests more than ``deviations`` median absolute deviations (MAD) from the group median.

    Cycle times are grouped by product and station. Small groups and those with zero MAD are skipped.
    """
    abs_deviation = F.abs(col(CYCLE_COLUMN) - col("median_seconds"))
    deviation_histogram = (
        with_ranks(cycle_histogram(model.tests), SETUP_KEYS, CYCLE_COLUMN)
        .filter(col("rows_total") >= min_tests)
        .withColumn(
            "median_seconds",
            quantile(CYCLE_COLUMN, 0.5).over(Window.partitionBy(*SETUP_KEYS)),
        )
        .withColumn("median_seconds", col("median_seconds").cast("decimal(9,3)"))
        .withColumn("distance", abs_deviation)
    )
    group_stats = (
        with_ranks(deviation_histogram, SETUP_KEYS, "distance")
        .groupBy(*SETUP_KEYS, "median_seconds")
        .agg(quantile("distance", 0.5).cast("decimal(11,4)").alias("mad_seconds"))
        .filter(col("mad_seconds") > 0)
    )
    return (
        model.tests.join(materialize(group_stats), SETUP_KEYS)
        .filter(abs_deviation > to_exact_decimal(deviations) * col("mad_seconds"))
        .select(
            "test_result_id",
            *SETUP_KEYS,
            CYCLE_COLUMN,
            *(col(name).cast("double") for name in ("median_seconds", "mad_seconds")),
        )
    )
