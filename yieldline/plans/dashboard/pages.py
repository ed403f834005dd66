"""Dashboard pages, precomputed for every slicer selection in one pass over the test results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from yieldline.functions.dates import date_of_test
from yieldline.functions.measures import (
    ALL,
    BLANK,
    COUNTS_WITH_TARGET,
    explode_dimensions,
    measure_columns,
    or_all,
    roll_up_counts,
)
from yieldline.model import Model
from yieldline.plans.dashboard.visuals import tally_against_target
from yieldline.schema import FAILURE_MODES, LINES, PLANTS, PRODUCTS, STATIONS


def yield_overview_page(model: Model) -> DataFrame:
    """Build the data for the overview page's five visuals, overall and per product."""
    counts = tally_against_target(
        model, "product_id", "line_id", "station_id", "shift_name", date_of_test()
    )
    visuals = {
        "kpis": lit(ALL),
        "daily_trend": "test_date",
        "by_line": "line_code",
        "by_station": "station_code",
        "by_shift": "shift_name",
    }
    page = _aggregate_page(
        model.describe(counts, PRODUCTS, LINES, STATIONS), "product_code", visuals
    )
    return page.select(
        col("selection").alias("product_selection"),
        "visual",
        "label",
        *measure_columns(
            "total_tests", "failed_units", "first_pass_yield", "defect_rate"
        ),
        *measure_columns("average_cycle_time", "cycle_target_attainment"),
    )


def failure_analysis_page(model: Model) -> DataFrame:
    """Build the KPI, mode and category datasets for the failure page, overall and per plant."""
    counts = tally_against_target(model, "line_id", "failure_mode_id")
    visuals = {
        "kpis": lit(ALL),
        "by_mode": coalesce("failure_description", lit(BLANK)),
        "by_category": coalesce("failure_category", lit(BLANK)),
    }
    page = _aggregate_page(
        model.describe(counts, LINES, PLANTS, FAILURE_MODES), "plant_code", visuals
    )
    return page.select(
        col("selection").alias("plant_selection"),
        "visual",
        "label",
        *measure_columns("failed_units", "defect_rate", "cycle_target_attainment"),
    )


def measure_cube(model: Model) -> DataFrame:
    """Compute all seven measures over a cube of plant, product, station and shift."""
    dimensions = ("plant_code", "product_code", "station_code", "shift_name")
    counts = tally_against_target(
        model, "line_id", "product_id", "station_id", "shift_name"
    )
    cube = model.describe(counts, LINES, PLANTS, PRODUCTS, STATIONS).cube(*dimensions)
    return roll_up_counts(cube, COUNTS_WITH_TARGET).select(
        *map(or_all, dimensions), *measure_columns()
    )


def _aggregate_page(
    counts: DataFrame, slicer_col: str, visuals: dict[str, Column | str]
) -> DataFrame:
    """Roll up counts by visual and label, overall and for each value of ``slicer_col``."""
    exploded_df = counts.select(
        "*", explode_dimensions(visuals, "visual", "label")
    ).withColumn("selection", explode(array(lit(ALL), slicer_col)))
    return roll_up_counts(
        exploded_df.groupBy("selection", "visual", "label"), COUNTS_WITH_TARGET
    )
