"""Compute cycle time control limits with sigma clipping, so that stalls do not widen them."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import isqrt, sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldline.functions.measures import is_passed
from yieldline.model import Model
from yieldline.operators.groups import apply_per_group
from yieldline.plans.process.cycle_times import (
    CYCLE_COLUMN,
    SETUP_KEYS,
    cycle_histogram,
)

SIGMAS = 3

_LIMITS_SCHEMA = "passed_units bigint, kept_units bigint, rounds int, mean_seconds double, stddev_seconds double"


def clipped_cycle_limits(model: Model) -> DataFrame:
    """Compute limits per product and station, clipping passed tests at three sigma to convergence.

    The tests are scanned once. Clipping then runs on a histogram of cycle times in integer
    hundredths of a second, so comparisons are exact and a value equal to a limit is retained.
    """
    histogram = cycle_histogram(model.tests.filter(is_passed())).select(
        *SETUP_KEYS,
        (col(CYCLE_COLUMN) * 100).cast("bigint").alias("hundredths"),
        "frequency",
    )
    return apply_per_group(
        histogram, SETUP_KEYS, _sigma_clip, _LIMITS_SCHEMA
    ).withColumn(
        "upper_limit_seconds", col("mean_seconds") + SIGMAS * col("stddev_seconds")
    )


def _sigma_clip(histogram: list[tuple[int, int]]) -> Iterator[tuple]:
    """Iteratively remove outliers from a sorted histogram and yield the resulting statistics.

    The retained values form a contiguous range, so their moments are computed from prefix sums.
    """
    values = [value for value, _ in histogram]
    moments = [
        [0, *accumulate(n * value**power for value, n in histogram)]
        for power in range(3)
    ]

    low, high, iterations = 0, len(values), 0
    while True:
        count, total, sum_squares = (moment[high] - moment[low] for moment in moments)
        scaled_variance = count * sum_squares - total**2
        scaled_margin = isqrt(SIGMAS**2 * scaled_variance)
        new_low = bisect_left(values, -((scaled_margin - total) // count), low, high)
        new_high = bisect_right(values, (total + scaled_margin) // count, low, high)
        if (new_low, new_high) == (low, high):
            break
        low, high, iterations = new_low, new_high, iterations + 1

    yield moments[0][-1], count, iterations, total / count / 100, sqrt(
        scaled_variance
    ) / count / 100
