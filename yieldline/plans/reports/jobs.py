"""Entry points for the standard reports. Each job reads the model stored in ``data_dir``."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yieldline.functions.periods import days_between
from yieldline.model import Model
from yieldline.operators.checks import require_passed, union_by_name
from yieldline.plans.loading.cleaning import accepted_tests
from yieldline.plans.loading.incremental import (
    latest_model,
    merge_export,
    copy_missing_tables,
)
from yieldline.plans.reports import (
    detail,
    failures,
    shared_views,
    trends,
    views,
    yields,
)
from yieldline.schema import MODEL_TABLES, RAW_RESULTS, TESTS
from yieldline.sources.scratch import materialize
from yieldline.sources.warehouse import Warehouse, open_target

PERIODS = {
    "(all)": {},
    "month": {"calendar_year": [2026], "month_no": [3]},
    "week": {"test_year": [2026], "test_week": [1]},
    "range": {"test_date": days_between("2026-03-25", "2026-04-07")},
}


def rank_lines_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lines by first-pass yield directly from the raw export, without running a load."""
    source = Warehouse(spark, data_dir)
    model = Model(source.read)
    tests = accepted_tests(source.read(RAW_RESULTS), model)
    return yields.rank_lines(model.replacing({TESTS: tests}))


def result_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test with its dimensions, ISO week and unit metrics for ad hoc analysis."""
    return detail.build_result_detail(Model.open(spark, data_dir))


def load_and_report_periods(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    periods: Mapping[str, Mapping[str, Collection]] = PERIODS,
) -> DataFrame:
    """Store tests partitioned by month, merge in the raw rows, and report yield per period.

    ``periods`` maps a name to date filters. Each period reads only its own month partitions.
    """
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    copy_missing_tables(warehouse, source, TESTS)
    merge_export(warehouse, source.read(RAW_RESULTS), latest_model(source, warehouse))
    warehouse.publish()
    model = latest_model(source, warehouse)
    reports = {
        name: yields.yield_by_station(model.sliced(filters))
        for name, filters in periods.items()
    }
    return _union_with_label("selection", reports)


def publish_live_views(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Publish catalog views and query their totals from a new session before and after a merge."""
    source = Warehouse(spark, data_dir)
    warehouse = open_target(spark, target)
    copy_missing_tables(warehouse, source, *MODEL_TABLES)
    shared_views.publish_views(warehouse, database)
    reader_session = spark.newSession()
    before = materialize(shared_views.query_view_totals(reader_session, database))
    merge_export(warehouse, source.read(RAW_RESULTS), Model(warehouse.read))
    warehouse.publish()
    after = materialize(shared_views.query_view_totals(reader_session, database))
    return _union_with_label("stage", {"before": before, "after": after})


def publish_and_reconcile_views(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Register the four reporting views and reconcile their totals against the fact table.

    If ``strict`` is set, any mismatch fails the job.
    """
    model = Model.open(spark, data_dir)
    views.register_views(views.define_views(model))
    report = views.reconcile_views(model)
    if strict:
        require_passed(report)
    return report


def yield_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily first-pass yield and mean cycle time by plant, line and product."""
    return yields.yield_daily(Model.open(spark, data_dir))


def yield_by_plant_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall first-pass yield by plant and line name, lowest first."""
    return yields.yield_by_plant_line(Model.open(spark, data_dir))


def lines_below_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose yield is below the fleet-wide yield."""
    return yields.lines_below_fleet(Model.open(spark, data_dir))


def station_performance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute volume, yield, and mean and exact 95th percentile cycle time per station."""
    return yields.station_performance(Model.open(spark, data_dir), **options)


def rolled_throughput_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weekly probability of passing all of AOI, ICT and FCT."""
    return yields.rolled_throughput_yield(Model.open(spark, data_dir))


def failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each failure mode's percentage and cumulative percentage of all failures."""
    return failures.failure_pareto(Model.open(spark, data_dir))


def pareto_class(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify failure modes using a Pareto cutoff of 80 percent of cumulative failures."""
    return failures.pareto_class(Model.open(spark, data_dir), **options)


def top_failures_by_line(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the three most frequent failures per line, including ties."""
    return failures.top_failures_by_line(Model.open(spark, data_dir), **options)


def daily_yield_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's day-over-day yield change, skipping days without tests."""
    return trends.daily_yield_change(Model.open(spark, data_dir))


def rolling_yield(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each line's rolling yield over its last seven days with tests."""
    return trends.rolling_yield(Model.open(spark, data_dir), **options)


def rolling_calendar_yield(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each line's pooled yield over seven calendar days, on a continuous date spine."""
    return trends.rolling_calendar_yield(Model.open(spark, data_dir), **options)


def worst_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week with the worst yield change for each station."""
    return trends.worst_weekly_change(Model.open(spark, data_dir))


def moving_unit_yield(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each line's moving yield over a sliding window of its last 200 tests."""
    return trends.moving_unit_yield(Model.open(spark, data_dir), **options)


def _union_with_label(label_col: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(df.select(lit(name).alias(label_col), "*") for name, df in reports.items())
    )
