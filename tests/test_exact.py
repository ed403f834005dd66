"""Test ratio arithmetic against Python's exact fractions."""

from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import values
from yieldline.functions.exact import Ratio, mean_over, mean_seconds, percent


def format_percent(fraction):
    hundredths = floor(abs(fraction) * 10_000 + Fraction(1, 2))
    return str(Decimal(hundredths if fraction > 0 else -hundredths).scaleb(-2))


def test_percent_rounds_half_away_from_zero(spark):
    rows = [(23, 160), (201, 20_000), (-23, 160), (0, 5), (5, 5), (1, 0), (None, 3)]
    df = spark.createDataFrame(rows, "part bigint, total bigint")
    result = values(df.select(percent("part", "total").alias("pct")), "pct")
    assert result == ["14.38", "1.01", "-14.38", "0.00", "100.00", None, None]


def test_mean_is_rounded_only_once(spark):
    rows = [
        (Decimal("100.00"), 20_001),
        (Decimal("100.00"), 20_000),
        (Decimal("100.10"), 4),
    ]
    df = spark.createDataFrame(rows, "total decimal(18,2), n bigint")
    result = values(df.select(mean_seconds("total", "n").alias("mean")), "mean")
    assert result == ["0.00", "0.01", "25.03"]


@pytest.mark.parametrize("size", [12, 10**12])
def test_differences_are_rounded_and_ranked_exactly(spark, size):
    rng = Random(size)
    rows = []
    for row_id in range(200):
        b, d = (size - rng.randrange(6) for _ in range(2))
        rows.append(
            (row_id, b // 3 + rng.randrange(3), b, d // 3 + rng.randrange(3), d)
        )
    df = spark.createDataFrame(
        rows, "number int, a bigint, b bigint, c bigint, d bigint"
    )
    ratio_diff = Ratio.of("a", "b") - Ratio.of("c", "d")
    rank = F.rank().over(Window.orderBy(ratio_diff.sort_key()))
    result_df = df.select(
        "number", ratio_diff.percent().alias("pct"), rank.alias("place")
    )

    exact_diffs = [Fraction(a, b) - Fraction(c, d) for _, a, b, c, d in rows]
    assert sorted(values(result_df)) == [
        (row_id, format_percent(diff), 1 + sum(other < diff for other in exact_diffs))
        for row_id, diff in enumerate(exact_diffs)
    ]


def test_mean_of_repeating_decimals_rounds_half_up(spark):
    rows = [(1, 3), (1, 3), (1, 3), (1, 8)]
    df = spark.createDataFrame(rows, "part bigint, total bigint")
    mean = mean_over(Ratio.of("part", "total"), Window.partitionBy()).percent()
    assert set(values(df.select(mean.alias("mean")), "mean")) == {"28.13"}
