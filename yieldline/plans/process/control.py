"""Control charts, process capability and gauge drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from yieldline.functions.dates import date_of_test
from yieldline.functions.exact import to_wide_integer
from yieldline.functions.measures import (
    measure_columns,
    is_passed,
    measurement_and_limits,
    aggregate_counts,
)
from yieldline.model import Model
from yieldline.schema import PRODUCTS, STATIONS

SIGMAS = 3


def yield_control_chart(model: Model) -> DataFrame:
    """Build a p-chart of daily defect rates per station, with limits based on daily sample size."""
    center = col("station_failures") / col("station_tests")
    margin = SIGMAS * sqrt(center * (1 - center) / col("tested_units"))
    return model.describe(_daily_station_counts(model), STATIONS).select(
        "station_code",
        "test_date",
        "tested_units",
        *measure_columns("defect_rate"),
        center.alias("center_line"),
        greatest(center - margin, lit(0.0)).alias("lower_limit"),
        least(center + margin, lit(1.0)).alias("upper_limit"),
        _control_limit_signal().alias("signal"),
    )


def control_chart_runs(model: Model, min_days: int = 8) -> DataFrame:
    """Find runs of consecutive test days with a defect rate above the station's center line.

    Runs of at least ``min_days`` are flagged as ``sustained``, even within the three-sigma limit.
    Runs below the center line are not reported, since at low volumes most days have no failures.
    """
    is_above_center = _excess_failures() > 0
    station_window = Window.partitionBy("station_id").orderBy("test_date")
    runs = (
        _daily_station_counts(model)
        .withColumn("run_no", count_if(~is_above_center).over(station_window))
        .filter(is_above_center)
        .groupBy("station_id", "run_no")
        .agg(
            F.min("test_date").alias("start_date"),
            F.max("test_date").alias("end_date"),
            count("*").alias("run_days"),
            (F.sum("failed_units") / F.sum("tested_units")).alias("defect_rate"),
            F.max(col("station_failures") / col("station_tests")).alias("center_line"),
        )
        .withColumn("sustained", col("run_days") >= min_days)
    )
    return model.describe(runs, STATIONS).select("station_code", *runs.columns[2:])


def process_capability(model: Model) -> DataFrame:
    """Compute the performance indices Pp and Ppk per product, station and set of spec limits."""
    value, lower, upper = measurement_and_limits()
    # Subtract a spec limit before casting to double to avoid precision loss on large measurements.
    reference_limit = coalesce(lower, upper)
    offset = (value - reference_limit).cast("double")
    has_zero_variance = (count("*") > 1) & (F.min(value) == F.max(value))
    group_stats = (
        model.tests.filter(value.isNotNull() & reference_limit.isNotNull())
        .groupBy("product_id", "station_id", lower, upper)
        .agg(
            count("*").alias("measured_units"),
            F.sum(value).alias("total"),
            when(has_zero_variance, 0.0)
            .otherwise(stddev_samp(offset))
            .alias("stddev_value"),
            count_if((value < lower) | (value > upper)).alias("out_of_spec_units"),
        )
    )
    units, total, stddev = map(col, ("measured_units", "total", "stddev_value"))
    distance_to_limit = (
        least(upper * units - total, total - lower * units).cast("double") / units
    )
    return model.describe(group_stats, PRODUCTS, STATIONS).select(
        "product_code",
        "station_code",
        lower,
        upper,
        units,
        (total.cast("double") / units).alias("mean_value"),
        stddev,
        try_divide((upper - lower).cast("double"), 2 * SIGMAS * stddev).alias("pp"),
        try_divide(distance_to_limit, SIGMAS * stddev).alias("ppk"),
        "out_of_spec_units",
    )


def measurement_drift(model: Model, smoothing: float = 0.2) -> DataFrame:
    """Compute an EWMA of each station's daily mean normalized measurement for passing tests.

    Measurements are scaled from 0 (lower spec limit) to 1 (upper), so products can be pooled.
    ``smoothing`` is the weight of the latest day.
    """
    daily_means = _mean_positions(model, "station_id", date_of_test())
    history = sort_array(
        collect_list(struct("test_date", "measured_units", "mean_position"))
    )

    def append_ewma(acc: Column, daily_mean: Column) -> Column:
        ewma = smoothing * daily_mean + (1 - smoothing) * try_element_at(acc, lit(-1))
        return array_append(acc, coalesce(ewma, daily_mean))

    smoothed = aggregate(
        "day.mean_position", array().cast("array<double>"), append_ewma
    )
    station_history = daily_means.groupBy("station_id").agg(history.alias("day"))
    return (
        model.describe(
            station_history.withColumn("smoothed_position", smoothed), STATIONS
        )
        .select("station_code", inline(arrays_zip("day", "smoothed_position")))
        .select("station_code", "day.*", "smoothed_position")
    )


def station_gauge_bias(model: Model) -> DataFrame:
    """Compute each station's bias against other stations of its test type, on the same products.

    ``bias`` is a fraction of the spec range. Products measured by only one station of a test type
    cannot be compared and are excluded.
    """
    peer_window = Window.partitionBy("product_id", "test_type")
    units = col("measured_units")
    position = col("mean_position")
    peer_mean = try_divide(
        F.sum(units * position).over(peer_window) - units * position,
        F.sum(units).over(peer_window) - units,
    )
    return (
        model.describe(_mean_positions(model, "product_id", "station_id"), STATIONS)
        .withColumn("gap", position - peer_mean)
        .dropna(subset="gap")
        .groupBy("station_code", "test_type")
        .agg(
            count("*").alias("compared_products"),
            F.sum(units).alias("measured_units"),
            (F.sum(units * col("gap")) / F.sum(units)).alias("bias"),
        )
    )


def _mean_positions(model: Model, *group_cols: Column | str) -> DataFrame:
    """Average the measurements of passing tests per group, normalized to their spec range."""
    value, lower, upper = measurement_and_limits()
    position = (value - lower).cast("double") / (upper - lower).cast("double")
    return (
        model.tests.filter(is_passed() & value.isNotNull() & (lower < upper))
        .groupBy(*group_cols)
        .agg(count("*").alias("measured_units"), avg(position).alias("mean_position"))
    )


def _daily_station_counts(model: Model) -> DataFrame:
    station_window = Window.partitionBy("station_id")
    return aggregate_counts(model.tests, "station_id", date_of_test()).withColumns(
        {
            "station_tests": F.sum("tested_units").over(station_window),
            "station_failures": F.sum("failed_units").over(station_window),
        }
    )


def _excess_failures() -> Column:
    """Return daily observed minus expected failures, times ``station_tests`` to avoid fractions."""
    scaled_expected = to_wide_integer("station_failures") * to_wide_integer(
        "tested_units"
    )
    return (
        to_wide_integer("failed_units") * to_wide_integer("station_tests")
        - scaled_expected
    ).cast("double")


def _control_limit_signal() -> Column:
    """Flag control limit violations, comparing squared integers so a day on a limit is not flagged."""
    excess = _excess_failures()
    failures = col("station_failures").cast("double")
    threshold = (
        SIGMAS**2 * failures * (col("station_tests") - failures) * col("tested_units")
    )
    return (
        when(excess * excess <= threshold, "none")
        .when(excess > 0, "high")
        .otherwise("low")
    )
