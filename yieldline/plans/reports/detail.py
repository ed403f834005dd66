"""Denormalized detail view of tests with their dimensions, date parts and unit metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from yieldline.functions.dates import date_parts
from yieldline.functions.measures import is_failed, is_passed
from yieldline.model import Model
from yieldline.schema import FAILURE_MODES, LINES, LOTS, PLANTS, PRODUCTS, STATIONS

# Columns of the detail view. Downstream consumers depend on this order.
DETAIL_COLUMNS = (
    "test_result_id",
    "serial_number",
    "tested_at",
    "test_date",
    "test_year",
    "test_week",
    "plant_code",
    "plant_name",
    "line_code",
    "line_name",
    "product_code",
    "product_name",
    "product_family",
    "lot_code",
    "station_code",
    "station_name",
    "test_type",
    "shift_name",
    "operator_code",
    "outcome",
    "pass_count",
    "fail_count",
    "cycle_time_seconds",
    "target_cycle_seconds",
    "cycle_variance_seconds",
    "measurement_value",
    "lower_spec_limit",
    "upper_spec_limit",
    "failure_code",
    "failure_category",
    "failure_description",
)


def unit_metrics() -> dict[str, Column]:
    """Return expressions for 0/1 pass and fail flags and cycle time minus the product's target."""
    return {
        "pass_count": when(is_passed(), 1).otherwise(0),
        "fail_count": when(is_failed(), 1).otherwise(0),
        "cycle_variance_seconds": col("cycle_time_seconds")
        - col("target_cycle_seconds"),
    }


def join_test_dimensions(model: Model) -> DataFrame:
    """Join tests to all dimensions and add the derived detail columns, dropping orphaned tests.

    The lots table may be too large to broadcast, so it is joined first, while rows are still narrow.
    """
    dimensions = LOTS, LINES, PLANTS, PRODUCTS, STATIONS, FAILURE_MODES
    joined_df = model.without_lot_plans().describe(model.tests, *dimensions)
    return joined_df.withColumns({**date_parts(), **unit_metrics()})


def build_result_detail(model: Model) -> DataFrame:
    """Return one row per test with valid foreign keys.

    Line and product come from the test record, not from its lot.
    """
    return join_test_dimensions(model).select(*DETAIL_COLUMNS)
