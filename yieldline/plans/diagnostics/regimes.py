"""Detect change points in each station's defect rate using binary segmentation."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from yieldline.functions.dates import date_of_test
from yieldline.functions.measures import measure_columns, aggregate_counts
from yieldline.model import Model
from yieldline.operators.groups import apply_per_group
from yieldline.schema import STATIONS

_SEGMENT_SCHEMA = (
    "start_date date, end_date date, tested_units bigint, failed_units bigint"
)


def station_yield_regimes(model: Model, min_score: float = 16) -> DataFrame:
    """Split each station's daily time series into segments with a stable defect rate.

    A segment is split at the point that maximises the chi-square statistic between the two sides,
    provided it exceeds ``min_score``. The input is pre-aggregated to one row per station and day.
    """
    daily_counts = model.describe(
        aggregate_counts(model.tests, "station_id", date_of_test()), STATIONS
    ).select("station_code", "test_date", "tested_units", "failed_units")
    segments = apply_per_group(
        daily_counts,
        ["station_code"],
        _binary_segmentation,
        _SEGMENT_SCHEMA,
        min_score=min_score,
    )
    return segments.select("*", *measure_columns("defect_rate"))


def _binary_segmentation(
    days: list[tuple[date, int, int]], min_score: float
) -> Iterator[tuple]:
    dates, *counts = zip(*days)
    cum_tests, cum_failures = ([0, *accumulate(daily)] for daily in counts)
    pending = [(0, len(dates))]
    while pending:
        start, end = pending.pop()
        n, f = (
            cum_tests[end] - cum_tests[start],
            cum_failures[end] - cum_failures[start],
        )
        scores = {
            split: _chi_square(
                cum_tests[split] - cum_tests[start],
                cum_failures[split] - cum_failures[start],
                n,
                f,
            )
            for split in range(start + 1, end)
        }
        best_split = max(scores, key=scores.get, default=None)
        if best_split is not None and scores[best_split] > Fraction(str(min_score)):
            pending += [(start, best_split), (best_split, end)]
        else:
            yield dates[start], dates[end - 1], n, f


def _chi_square(n_left: int, f_left: int, n: int, f: int) -> Fraction:
    """Return the chi-square statistic comparing the first ``n_left`` of ``n`` tests with the rest.

    ``f_left`` and ``f`` are the corresponding failure counts.
    """
    if f in (0, n):
        return Fraction(0)
    return Fraction(
        n * (f_left * n - f * n_left) ** 2, n_left * (n - n_left) * f * (n - f)
    )
