"""Entry points for the dashboard datasets. Each reads the model stored in ``data_dir``.

``products`` and ``plants`` are the codes selected in a page's slicer; empty means no filter.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldline.model import Model
from yieldline.plans.dashboard import extract, pages, periods, visuals
from yieldline.sources.warehouse import open_target

Codes = Collection[str]

ENGINEERING_MEASURES = {
    "max_cycle_seconds": "max(cycle_time_seconds)",
    "distinct_lots": "count(DISTINCT lot_code)",
    "median_variance_seconds": "median(cycle_variance_seconds)",
    "failed_cycle_seconds": """
        try_divide(double(sum(cycle_time_seconds * fail_count)), sum(fail_count))""",
    "out_of_spec_share": """
        try_divide(
            count_if(measurement_value < lower_spec_limit OR measurement_value > upper_spec_limit),
            count(measurement_value - coalesce(lower_spec_limit, upper_spec_limit)))""",
}


def reporting_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the dashboard's snapshot of the detail view, and profile its columns."""
    snapshot = extract.refresh_extract(
        open_target(spark, target), Model.open(spark, data_dir)
    )
    return extract.profile_extract(snapshot)


def yield_overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all datasets for the overview page, overall and per product."""
    return pages.yield_overview_page(Model.open(spark, data_dir))


def failure_analysis_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI, mode and category datasets for the failure page, overall and per plant."""
    return pages.failure_analysis_page(Model.open(spark, data_dir))


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven measures over a cube of plant, product, station and shift."""
    return pages.measure_cube(Model.open(spark, data_dir))


def evaluate_custom_measures(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("plant_code", "product_family", "test_type"),
    built_in: Sequence[str] = ("total_tests", "first_pass_yield"),
    custom: Mapping[str, Column | str] = ENGINEERING_MEASURES,
    slicers: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Evaluate custom aggregates over individual test results alongside the built-in measures.

    ``custom`` maps a name to a column or a SQL expression.
    """
    custom_exprs = (
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in custom.items()
    )
    return visuals.evaluate_measures(
        Model.open(spark, data_dir), by, *built_in, *custom_exprs, slicers=slicers
    )


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for full calendar years, with daily test counts."""
    return periods.calendar_table(Model.open(spark, data_dir))


def date_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven measures at each drill level: total, year, quarter, month and day."""
    return periods.date_hierarchy_rollup(Model.open(spark, data_dir))


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and plant codes available in the slicers."""
    return visuals.slicer_values(Model.open(spark, data_dir))


def column_totals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the default aggregate of each numeric column, per production lot by default."""
    return visuals.column_totals(Model.open(spark, data_dir), **options)


def overview_kpis(
    spark: SparkSession, data_dir: str, products: Codes = ()
) -> DataFrame:
    """Compute test count, yield, failure count and mean cycle time for the selected products."""
    return visuals.overview_kpis(_open_overview_model(spark, data_dir, products))


def daily_yield_trend(
    spark: SparkSession, data_dir: str, products: Codes = ()
) -> DataFrame:
    """Compute daily yield, pooled over all lines, for the selected products."""
    return visuals.yield_by(
        _open_overview_model(spark, data_dir, products), "test_date"
    )


def yield_by_line(
    spark: SparkSession, data_dir: str, products: Codes = ()
) -> DataFrame:
    """Compute yield per line for the selected products."""
    return visuals.yield_by(
        _open_overview_model(spark, data_dir, products), "line_code"
    )


def failures_by_station(
    spark: SparkSession, data_dir: str, products: Codes = ()
) -> DataFrame:
    """Count failures per station for the selected products, in descending order."""
    return visuals.failures_by(
        _open_overview_model(spark, data_dir, products), "station_code"
    )


def shift_performance(
    spark: SparkSession, data_dir: str, products: Codes = ()
) -> DataFrame:
    """Compute defect rate and cycle target attainment per shift for the selected products."""
    return visuals.shift_performance(_open_overview_model(spark, data_dir, products))


def failure_kpis(spark: SparkSession, data_dir: str, plants: Codes = ()) -> DataFrame:
    """Compute failure count, defect rate and cycle target attainment for the selected plants."""
    return visuals.failure_kpis(_open_failure_model(spark, data_dir, plants))


def failures_by_mode(
    spark: SparkSession, data_dir: str, plants: Codes = ()
) -> DataFrame:
    """Count failures per description for the selected plants, in descending order."""
    return visuals.failures_by(
        _open_failure_model(spark, data_dir, plants), "failure_description"
    )


def failures_by_category(
    spark: SparkSession, data_dir: str, plants: Codes = ()
) -> DataFrame:
    """Count failures per category for the selected plants, in descending order."""
    return visuals.failures_by(
        _open_failure_model(spark, data_dir, plants), "failure_category"
    )


def failure_hotspots(
    spark: SparkSession, data_dir: str, plants: Codes = ()
) -> DataFrame:
    """Aggregate failures by line, station and failure mode for the selected plants."""
    return visuals.failure_hotspots(_open_failure_model(spark, data_dir, plants))


def _open_overview_model(spark: SparkSession, data_dir: str, products: Codes) -> Model:
    return Model.open(spark, data_dir).sliced({"product_code": products})


def _open_failure_model(spark: SparkSession, data_dir: str, plants: Codes) -> Model:
    return Model.open(spark, data_dir).sliced({"plant_code": plants})
