"""Date filters and helpers for pruning monthly partitions."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, trunc

from yieldline.functions.dates import clock_time, month_label

_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Python equivalents of the test date columns defined in ``date_parts`` and ``date_levels``.
DAY_COLUMNS: dict[str, Callable[[date], object]] = {
    "test_date": lambda day: day,
    "test_year": lambda day: day.isocalendar().year,
    "test_week": lambda day: day.isocalendar().week,
    "calendar_year": lambda day: day.year,
    "month_no": lambda day: day.month,
    "month_name": lambda day: _MONTH_NAMES[day.month - 1],
    "quarter_no": lambda day: (day.month + 2) // 3,
    "quarter_name": lambda day: f"Qtr {(day.month + 2) // 3}",
    "day_no": lambda day: day.day,
}


def days_between(start_date: date | str, end_date: date | str) -> list[date]:
    """Return every date in the inclusive range, for use as ``test_date`` slicer values."""
    start, end = (_as_date(day).toordinal() for day in (start_date, end_date))
    return [date.fromordinal(ordinal) for ordinal in range(start, end + 1)]


def get_overlapping_months(
    df: DataFrame, start_col: str, end_col: str, margin: timedelta
) -> set[str]:
    """Return the months that overlap any row's time range, padded by ``margin`` on both sides."""
    padded_bounds = col(start_col) - lit(margin), col(end_col) + lit(margin)
    start, end = (trunc(timestamp.cast("date"), "month") for timestamp in padded_bounds)
    ranges_df = df.select(start.alias("start"), end.alias("end")).distinct()
    months_df = ranges_df.select(
        explode(sequence("start", "end", expr("INTERVAL 1 MONTH")))
    )
    return {month for (month,) in months_df.select(month_label("col")).collect()}


@dataclass(frozen=True)
class DateFilter:
    """Date slicers combined with AND. ``in`` checks if a ``yyyy-MM`` month may contain a match."""

    slicers: tuple[tuple[str, frozenset], ...] = ()

    def narrowed(self, column: str, values: Iterable) -> DateFilter:
        """Return a new filter that also requires ``column`` to be one of ``values``."""
        parse = (
            _as_date
            if column == "test_date"
            else str if column.endswith("name") else int
        )
        return DateFilter(
            (
                *self.slicers,
                (column, frozenset(parse(v) for v in values if v is not None)),
            )
        )

    def __contains__(self, month: str) -> bool:
        try:
            month_start = date.fromisoformat(f"{month}-01")
        except ValueError:
            return True
        month_end = month_start.replace(
            day=monthrange(month_start.year, month_start.month)[1]
        )
        return any(map(self._passes, days_between(month_start, month_end)))

    def time_range(self) -> Column:
        """Return a pushdown predicate that bounds ``tested_at`` if dates or years are filtered."""
        for column, values in self.slicers:
            if column == "test_date":
                return self._range_within(values)
            if column.endswith("year") and all(1 < year < 9999 for year in values):
                spans = (
                    days_between(date(y - 1, 12, 29), date(y + 1, 1, 3)) for y in values
                )
                return self._range_within([day for span in spans for day in span])
        return lit(True)

    def _range_within(self, candidates: Collection[date]) -> Column:
        if not (days := list(filter(self._passes, candidates))):
            return lit(False)
        end = clock_time(max(days)) + lit(timedelta(days=1))
        return (col("tested_at") >= clock_time(min(days))) & (col("tested_at") < end)

    def _passes(self, day: date) -> bool:
        return all(
            DAY_COLUMNS[column](day) in values for column, values in self.slicers
        )


def _as_date(day: date | str) -> date:
    return date.fromisoformat(str(day)[:10])
