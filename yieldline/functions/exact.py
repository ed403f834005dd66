"""Exact ratios that are rounded once and compared without floating-point error.

Yields often fall exactly on a rounding midpoint: 23 of 160 is 14.375 percent, which doubles round
to 14.37. To avoid this, ratios are kept as an integer numerator and denominator until output.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    nullifzero,
    struct,
    when,
)

# A sort key holds 60 decimal places. Any two distinct ratios with denominators below 10^26
# differ within the first 52.
_KEY_DIGITS = 12
_KEY_GROUPS = 5

_MEAN_DIGITS = 24


def to_wide_integer(value: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)``, which is wide enough for products of row counts."""
    return (col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def to_exact_decimal(value: float | Decimal) -> Column:
    """Convert a threshold to an exact decimal literal, so 0.15 does not become 0.1499999..."""
    return lit(Decimal(str(value)))


@dataclass(frozen=True)
class Ratio:
    """A fraction of two integer columns. Evaluates to null when the denominator is zero."""

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, numerator: Column | str, denominator: Column | str) -> Ratio:
        """Build a ratio from two integer columns. The denominator must be non-negative."""
        return cls(to_wide_integer(numerator), nullifzero(to_wide_integer(denominator)))

    @classmethod
    def constant(cls, value: float) -> Ratio:
        """Build an exact ratio from the decimal representation of a threshold."""
        return cls.of(*map(lit, Decimal(str(value)).as_integer_ratio()))

    def __truediv__(self, other: Ratio) -> Ratio:
        return Ratio.of(
            self.numerator * other.denominator, self.denominator * other.numerator
        )

    def __sub__(self, other: Ratio) -> Ratio:
        return Ratio(
            self.numerator * other.denominator - other.numerator * self.denominator,
            self.denominator * other.denominator,
        )

    def __lt__(self, other: Ratio) -> Column:
        return (self - other).numerator < 0

    def to_double(self) -> Column:
        """Return the ratio as an unrounded double."""
        return self.numerator.cast("double") / self.denominator.cast("double")

    def nearest(self, scale: int = 1) -> Column:
        """Round ``scale`` times the ratio to the nearest integer, with ties away from zero."""
        offset = when(self.numerator < 0, -self.denominator).otherwise(self.denominator)
        return integer_divide(
            self.numerator * (2 * scale) + offset, self.denominator * 2
        )

    def percent(self) -> Column:
        """Return the ratio as a percentage rounded to two decimal places."""
        return (self.nearest(10_000) * to_exact_decimal(0.01)).cast("decimal(5,2)")

    def sort_key(self) -> Column:
        """Return a key that sorts ratios exactly and is equal only for equal ratios."""
        digit_groups, remainder = [], self.numerator
        for _ in range(_KEY_GROUPS):
            remainder = remainder * 10**_KEY_DIGITS
            digit_groups.append(integer_divide(remainder, self.denominator))
            remainder = remainder % self.denominator
        return struct(*digit_groups)


def mean_over(ratio: Ratio, window: WindowSpec) -> Ratio:
    """Compute the unweighted mean of ratios between 0 and 1 over a window.

    A common denominator would overflow, so each ratio is converted to fixed point with 24 decimal
    places. Values are rounded up so that repeating decimals, such as thirds, that sum to an exact
    rounding midpoint do not fall just below it.
    """
    scale = to_wide_integer(to_exact_decimal(10**_MEAN_DIGITS))
    dividend = ratio.numerator * scale + ratio.denominator - 1
    scaled_ratio = to_wide_integer(
        (dividend - dividend % ratio.denominator) / ratio.denominator
    )
    return Ratio(F.sum(scaled_ratio).over(window), count("*").over(window) * scale)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total`` as a percentage with two decimal places; null if the total is 0."""
    return Ratio.of(part, total).percent()


def mean_seconds(total_seconds_col: str, count_col: str) -> Column:
    """Compute the mean duration from an exact sum, rounding once to two decimal places."""
    hundredths = Ratio.of(col(total_seconds_col) * 100, count_col).nearest()
    return (hundredths * to_exact_decimal(0.01)).cast("decimal(8,2)")
