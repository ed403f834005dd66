"""Define the four SQL reporting views and reconcile them against the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from yieldline.functions.measures import is_failed
from yieldline.model import Model
from yieldline.operators.checks import union_by_name
from yieldline.plans.reports.detail import build_result_detail
from yieldline.plans.reports.failures import failure_pareto
from yieldline.plans.reports.yields import station_performance, yield_daily
from yieldline.schema import LINES, PLANTS, PRODUCTS, STATIONS, TESTS
from yieldline.sources.scratch import materialize


def define_views(model: Model, validated: bool = False) -> dict[str, DataFrame]:
    """Return the view DataFrames keyed by view name.

    All four use the same tests: those whose lot, line, plant, product and station exist. Set
    ``validated`` to skip the foreign key filter when the model has just been validated.
    """
    resolved_model = (
        model if validated else model.replacing({TESTS: _filter_resolved_tests(model)})
    )
    return {
        "v_test_detail": build_result_detail(model),
        "v_yield_daily": yield_daily(resolved_model),
        "v_station_performance": station_performance(resolved_model),
        "v_failure_pareto": failure_pareto(resolved_model),
    }


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any with the same name."""
    for view_name, df in views.items():
        df.createOrReplaceTempView(view_name)


def reconcile_views(model: Model) -> DataFrame:
    """Compare each registered view's test count with the expected count from the fact table."""
    tests = model.tests
    checks = {
        "v_test_detail": (lit(1), tests),
        "v_yield_daily": (col("tested_units"), tests),
        "v_station_performance": (col("tested_units"), tests),
        "v_failure_pareto": (col("failure_count"), tests.filter(is_failed())),
    }
    totals = (
        tests.sparkSession.table(view_name)
        .agg(
            count("*").alias("view_rows"),
            zeroifnull(F.sum(units_expr)).alias("observed_units"),
        )
        .select(
            lit(view_name).alias("view_name"),
            "*",
            expected_tests.agg(count("*")).scalar().alias("expected_units"),
        )
        for view_name, (units_expr, expected_tests) in checks.items()
    )
    return union_by_name(*totals).withColumn(
        "passed", col("observed_units") == col("expected_units")
    )


def _filter_resolved_tests(model: Model) -> DataFrame:
    """Return the tests whose lot, line, plant, product and station all exist.

    The few unknown lot ids are materialized once, so no summary has to shuffle the tests by lot.
    """
    unknown_lots = (
        model.tests.select("lot_id").distinct().join(model.lots, "lot_id", "left_anti")
    )
    tests = model.tests.join(materialize(unknown_lots), "lot_id", "left_anti")
    return model.describe(tests, LINES, PLANTS, PRODUCTS, STATIONS).select(
        *TESTS.columns
    )
