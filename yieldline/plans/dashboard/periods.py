"""The date dimension and its drill hierarchy, by calendar year rather than ISO year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    make_date,
    row_number,
    sequence,
    trunc,
    when,
    year,
)

from yieldline.functions.dates import date_levels, date_of_test, month_label
from yieldline.functions.measures import (
    ALL,
    COUNTS_WITH_TARGET,
    explode_dimensions,
    measure_columns,
    roll_up_counts,
    aggregate_counts,
)
from yieldline.model import Model
from yieldline.plans.dashboard.visuals import tally_against_target


def calendar_table(model: Model) -> DataFrame:
    """Build the date dimension for the calendar years the tests span, with daily test counts.

    To fill gaps, each test date generates the dates without tests that follow it. The first test
    date also generates those back to the start of its year.
    """
    test_date = col("test_date")
    date_window = Window.orderBy("test_date")
    fill_start = when(
        row_number().over(date_window) == 1, trunc(test_date, "year")
    ).otherwise(test_date)
    year_end = make_date(year(test_date), lit(12), lit(31))
    fill_end = coalesce(date_sub(lead(test_date).over(date_window), 1), year_end)
    levels = date_levels("calendar_date")
    return (
        aggregate_counts(model.tests, date_of_test())
        .withColumn(
            "offsets",
            sequence(datediff(fill_start, test_date), datediff(fill_end, test_date)),
        )
        .withColumn("offset", explode("offsets"))
        .withColumn("calendar_date", date_add(test_date, "offset"))
        .withColumns(levels)
        .withColumn(
            "total_tests", when(col("offset") == 0, col("tested_units")).otherwise(0)
        )
        .select("calendar_date", *levels, "total_tests")
    )


def date_hierarchy_rollup(model: Model) -> DataFrame:
    """Compute all seven measures overall and for each year, quarter, month and day with tests."""
    levels = {
        "total": lit(ALL),
        "year": "calendar_year",
        "quarter": concat_ws(" ", "calendar_year", "quarter_name"),
        "month": month_label("test_date"),
        "day": "test_date",
    }
    periods = (
        tally_against_target(model, date_of_test())
        .withColumns(date_levels("test_date"))
        .select("*", explode_dimensions(levels, "drill_level", "period"))
        .groupBy("drill_level", "period")
    )
    return roll_up_counts(periods, COUNTS_WITH_TARGET).select(
        "drill_level", "period", *measure_columns()
    )
