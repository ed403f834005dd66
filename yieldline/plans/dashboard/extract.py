"""The snapshot of the detail view that the dashboard imports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from yieldline.functions.text import lookup
from yieldline.model import Model
from yieldline.plans.reports.detail import DETAIL_COLUMNS, build_result_detail
from yieldline.schema import Table
from yieldline.sources.warehouse import Warehouse

# Display names that differ from the title-cased column name.
_DISPLAY_NAME_OVERRIDES = {
    "test_result_id": "Test Result ID",
    "serial_number": "serial_number",
    "test_year": "test_year",
    "test_week": "test_week",
    "shift_name": "Shift",
    "lower_spec_limit": "lower_spec_limit",
    "upper_spec_limit": "upper_spec_limit",
}

DISPLAY_NAMES = {
    column: _DISPLAY_NAME_OVERRIDES.get(column, column.replace("_", " ").title())
    for column in DETAIL_COLUMNS
}


def refresh_extract(warehouse: Warehouse, model: Model) -> DataFrame:
    """Publish a new snapshot with display names as column names, and return the stored table."""
    extract_df = build_result_detail(model).withColumnsRenamed(DISPLAY_NAMES)
    snapshot_table = Table("reporting_extract", dict(extract_df.dtypes))
    warehouse.replace({snapshot_table: extract_df})
    warehouse.publish()
    return warehouse.read(snapshot_table)


def profile_extract(snapshot: DataFrame) -> DataFrame:
    """Return the source name, display name, row count and null count of each snapshot column."""
    non_null_counts = snapshot.agg(
        count("*").alias("row_count"),
        *(
            count(display_name).alias(column)
            for column, display_name in DISPLAY_NAMES.items()
        ),
    )
    return non_null_counts.unpivot(
        "row_count", list(DISPLAY_NAMES), "source_column", "filled"
    ).select(
        "source_column",
        lookup(col("source_column"), DISPLAY_NAMES, "string").alias("display_name"),
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
    )
