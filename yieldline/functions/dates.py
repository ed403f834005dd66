"""Date and period expressions that are independent of the session time zone.

Test timestamps are timezone-naive plant local times. Load timestamps are instants, whose dates
are derived in UTC.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    format_string,
    lit,
    month,
    quarter,
    substring_index,
    trunc,
    unix_seconds,
    weekofyear,
    year,
)

from yieldline.functions.exact import integer_divide


def date_of_test() -> Column:
    """Return ``test_date``, the date of a test in plant local time."""
    return col("tested_at").cast("date").alias("test_date")


def week_of_test() -> Column:
    """Return ``week_start``, the Monday on or before the test date."""
    return trunc(date_of_test(), "week").alias("week_start")


def date_parts() -> dict[str, Column]:
    """Return the test date, ISO week-based year and ISO week (2025-12-29 is week 1 of 2026)."""
    test_date = date_of_test()
    return {
        "test_date": test_date,
        "test_year": extract(lit("YEAROFWEEK"), test_date),
        "test_week": weekofyear(test_date),
    }


def date_levels(col_name: str) -> dict[str, Column]:
    """Derive calendar dimension columns from a date or local timestamp, ignoring time of day.

    Adding these to a table avoids a join to the calendar dimension.
    """
    day = col(col_name).cast("date")
    return {
        "calendar_year": year(day),
        "month_no": month(day),
        "month_name": date_format(trunc(day, "month"), "MMMM"),
        "quarter_no": quarter(day),
        "quarter_name": format_string("Qtr %d", quarter(day)),
        "day_no": dayofmonth(day),
    }


def with_date_columns(tests_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Derive any missing date parts or calendar levels in ``columns`` from ``tested_at``."""
    missing = set(columns) - set(tests_df.columns)
    if not missing:
        return tests_df
    derived = {**date_parts(), **date_levels("tested_at")}
    return tests_df.withColumns(
        {name: derived[name] for name in derived if name in missing}
    )


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(floor(unix_seconds(col_name) / 86_400).cast("int"))


def month_label(col_name: str) -> Column:
    """Format a date or local timestamp column as ``yyyy-MM``."""
    return substring_index(col(col_name).cast("date").cast("string"), "-", 2)


def clock_time(value: date | datetime | str) -> Column:
    """Return a plant local time as a ``timestamp_ntz`` literal. Dates map to midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a local timestamp to fractional seconds since 1970-01-01 00:00 local time."""
    return (timestamp - clock_time("1970-01-01")).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a local timestamp."""
    return integer_divide(timestamp - clock_time("0001-01-01"), lit(bucket_width))
