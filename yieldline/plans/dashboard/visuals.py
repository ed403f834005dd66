"""Evaluate measures for one visual under the current slicer selection."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from yieldline.functions.dates import date_levels
from yieldline.functions.measures import (
    BLANK,
    COUNTS_WITH_TARGET,
    count_expressions,
    explode_dimensions,
    is_failed,
    measure_columns,
    is_passed,
    roll_up_counts,
    aggregate_counts,
)
from yieldline.model import Model
from yieldline.plans.reports.detail import join_test_dimensions, unit_metrics
from yieldline.schema import FAILURE_MODES, LINES, PLANTS, PRODUCTS, STATIONS


def tally_against_target(model: Model, *by: Column | str) -> DataFrame:
    """Aggregate test counts for known products, including how many met the cycle time target."""
    return aggregate_counts(_with_target(model), *by)


def evaluate_measures(
    model: Model,
    by: Sequence[str],
    *measures: Column | str,
    slicers: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Evaluate measures grouped by any test, detail, calendar or dimension columns.

    A measure is a built-in measure name, an expression over the aggregated counts, or any aggregate
    over those columns. An empty ``by`` returns one row, even when there are no tests.

    Counts are aggregated before dimensions are joined. A custom aggregate, or a unit metric in
    ``by`` or ``slicers``, requires row-level data, in which case all measures use the detail view.
    """
    slicers = {column: values for column, values in (slicers or {}).items() if values}
    metric_filters = {
        name: slicers.pop(name) for name in unit_metrics() if name in slicers
    }
    model = model.sliced(slicers) if slicers else model
    custom_aggs = {
        f"_own{i}": measure
        for i, measure in enumerate(measures)
        if _is_aggregate(model, measure)
    }
    if not (custom_aggs or metric_filters or unit_metrics().keys() & by):
        tests = _with_target(model)
        return model.totals(tests, by, count_expressions(tests)).select(
            *by, *measure_columns(*measures)
        )

    detail_df = _test_details(model)
    for column, values in metric_filters.items():
        detail_df = detail_df.filter(col(column).isin(list(values)))
    totals = detail_df.groupBy(*by).agg(
        *(
            expr.alias(name)
            for name, expr in (count_expressions(detail_df) | custom_aggs).items()
        )
    )
    aliased_aggs = {
        name: col(name).alias(*detail_df.agg(expr).columns)
        for name, expr in custom_aggs.items()
    }
    ordered_measures = (
        aliased_aggs.get(f"_own{i}", measure) for i, measure in enumerate(measures)
    )
    return totals.select(*by, *measure_columns(*ordered_measures))


def overview_kpis(model: Model) -> DataFrame:
    """Compute the overview page KPIs: test count, yield, failure count and mean cycle time."""
    return evaluate_measures(
        model,
        [],
        "total_tests",
        "first_pass_yield",
        "failed_units",
        "average_cycle_time",
    )


def failure_kpis(model: Model) -> DataFrame:
    """Compute the failure page KPIs: failure count, defect rate and cycle target attainment."""
    return evaluate_measures(
        model, [], "failed_units", "defect_rate", "cycle_target_attainment"
    )


def shift_performance(model: Model) -> DataFrame:
    """Compute defect rate and cycle target attainment per shift."""
    return evaluate_measures(
        model, ["shift_name"], "defect_rate", "cycle_target_attainment"
    )


def yield_by(model: Model, column: str) -> DataFrame:
    """Compute pooled yield, grouped and sorted by ``column``."""
    return evaluate_measures(model, [column], "first_pass_yield").orderBy(column)


def failures_by(model: Model, column: str) -> DataFrame:
    """Count failures per value of ``column``, in descending order.

    Passing tests have a ``(blank)`` failure mode and category.
    """
    failures = evaluate_measures(model, [column], "failed_units").fillna(
        BLANK, [column]
    )
    return failures.orderBy(desc("failed_units"), column)


def failure_hotspots(model: Model) -> DataFrame:
    """Aggregate failures by line, station and failure description.

    ``defect_rate`` is always 1 for a non-blank failure mode, since only failures have a mode.
    ``hotspot_rate`` therefore divides the failures by all tests at that line and station.
    """
    counts = aggregate_counts(model.tests, "line_id", "station_id", "failure_mode_id")
    location_keys = ["line_code", "station_code"]
    enriched_df = model.describe(counts, LINES, PLANTS, STATIONS, FAILURE_MODES).fillna(
        {"failure_description": BLANK}
    )
    location_test_count = F.sum("tested_units").over(Window.partitionBy(*location_keys))
    return roll_up_counts(
        enriched_df.groupBy(*location_keys, "failure_description")
    ).select(
        *location_keys,
        "failure_description",
        *measure_columns("failed_units", "defect_rate"),
        (col("failed_units") / location_test_count).alias("hotspot_rate"),
    )


def slicer_values(model: Model) -> DataFrame:
    """Return the distinct product and plant codes that have tests, as ``slicer`` and ``code``."""
    distinct_keys = model.tests.select("line_id", "product_id").distinct()
    slicers = explode_dimensions(
        {"product": "product_code", "plant": "plant_code"}, "slicer", "code"
    )
    return (
        model.describe(distinct_keys, LINES, PLANTS, PRODUCTS)
        .select(slicers)
        .distinct()
    )


def column_totals(model: Model, by: str = "lot_code") -> DataFrame:
    """Compute counts and exact sums of numeric columns per group. All-null input sums to null."""
    seconds_type = "decimal(20,2)"
    measurement_type = "decimal(24,4)"
    cycle_sum = F.sum("cycle_time_seconds")
    target_sum = F.sum("target_cycle_seconds")
    agg_exprs = {
        "test_count": count("*"),
        "pass_count": count_if(is_passed()),
        "fail_count": count_if(is_failed()),
        "cycle_seconds": cycle_sum.cast(seconds_type),
        "target_seconds": target_sum.cast(seconds_type),
        "variance_seconds": (cycle_sum - target_sum).cast(seconds_type),
        "measurement_total": F.sum("measurement_value").cast(measurement_type),
        "lower_limit_total": F.sum("lower_spec_limit").cast(measurement_type),
        "upper_limit_total": F.sum("upper_spec_limit").cast(measurement_type),
    }
    return model.totals(_with_target(model), [by], agg_exprs)


def _test_details(model: Model) -> DataFrame:
    return join_test_dimensions(model).withColumns(date_levels("tested_at"))


def _is_aggregate(model: Model, measure: Column | str) -> bool:
    """Detect an aggregate expression by checking whether it returns a row on empty input."""
    if isinstance(measure, str):
        return False
    empty_df = (
        _test_details(model)
        .limit(0)
        .withColumns(dict.fromkeys(COUNTS_WITH_TARGET, lit(0)))
    )
    return not empty_df.select(measure).isEmpty()


def _with_target(model: Model) -> DataFrame:
    targets = model.products.select("product_id", "target_cycle_seconds")
    return model.tests.join(targets, "product_id")
