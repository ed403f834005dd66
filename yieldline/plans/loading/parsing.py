"""Normalise the string fields of raw rows and cast them to their target types."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, trim, upper

from yieldline.functions.text import (
    blank_to_null,
    canonical,
    parse_clock_time,
    parse_decimal,
    parse_integer,
)
from yieldline.operators.checks import any_of
from yieldline.schema import OUTCOME_ALIASES, MEASUREMENT_TYPE, SECONDS_TYPE, SHIFTS

_parse_seconds = partial(parse_decimal, decimal_type=SECONDS_TYPE)
_parse_reading = partial(parse_decimal, decimal_type=MEASUREMENT_TYPE)

# Maps each parsed field to its raw source column and the parser for that column's trimmed text.
FIELDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "source_row_number": ("source_row_number", parse_integer),
    "serial_number": ("serial_number", upper),
    "lot_code": ("lot_code", upper),
    "line_code": ("line_code", upper),
    "product_code": ("product_code", upper),
    "station_code": ("station_code", upper),
    "shift_name": (
        "shift_name",
        partial(canonical, spellings={name: [name] for name in SHIFTS}),
    ),
    "tested_at": ("tested_at_text", parse_clock_time),
    "outcome": ("outcome_text", partial(canonical, spellings=OUTCOME_ALIASES)),
    "failure_code": ("failure_code", lambda text: upper(blank_to_null(text))),
    "cycle_time_seconds": ("cycle_time_seconds_text", _parse_seconds),
    "measurement_value": ("measurement_value_text", _parse_reading),
    "lower_spec_limit": ("lower_spec_limit_text", _parse_reading),
    "upper_spec_limit": ("upper_spec_limit_text", _parse_reading),
    "operator_code": ("operator_code", upper),
}

# A parse failure in any of these fields marks the row as malformed.
TYPED_FIELDS = (
    "source_row_number",
    "tested_at",
    "cycle_time_seconds",
    "measurement_value",
    "lower_spec_limit",
    "upper_spec_limit",
)


@cache
def parsed(name: str) -> Column:
    """Return the expression that parses a field, cached across loads and micro-batches."""
    source_column, parser = FIELDS[name]
    return parser(trim(source_column)).alias(name)


def select_parsed(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns from raw rows, parsing those listed in ``FIELDS``.

    A single-row generator acts as a predicate pushdown barrier, so Spark does not repeat the
    parsing in every downstream filter on these columns.
    """
    projection = [
        parsed(c) if isinstance(c, str) and c in FIELDS else c for c in columns
    ]
    return raw.select(*projection).select(inline(array(struct("*"))))


def parse_results(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``raw_id``, all parsed fields, ``malformed`` and any ``passthrough_columns``.

    A row is malformed when a numeric or timestamp field contains text that cannot be parsed.
    """
    return select_parsed(raw, "raw_id", *FIELDS, _is_malformed(), *passthrough_columns)


@cache
def _is_malformed() -> Column:
    # Subexpression elimination parses a field used twice in a projection only once, in a separate
    # method. That also keeps the generated code below the JVM's size limit for JIT compilation.
    parse_failed = any_of(
        parsed(n).isNull() & (trim(FIELDS[n][0]) != "") for n in TYPED_FIELDS
    )
    return coalesce(parse_failed, lit(False)).alias("malformed")


def select_test_attempts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the raw rows that have a serial number and a valid timestamp and outcome.

    Other validation errors are ignored, and retests and duplicates are kept.
    """
    rows = select_parsed(raw, "serial_number", "tested_at", "outcome", *columns)
    return rows.filter(col("serial_number") != "").dropna(
        subset=["tested_at", "outcome"]
    )
