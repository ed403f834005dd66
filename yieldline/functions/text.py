"""Parse tester output into codes, numbers and timestamps. Invalid input gives null, never an error.

Spark's casts are too lenient for ingestion (they accept ``2026`` as a timestamp and ignore tabs),
so each cast is guarded by a regex for the formats a tester may write.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    trim,
    try_element_at,
    upper,
    when,
    xxhash64,
)

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\z"
_ZERO_WITH_EXPONENT = r"(?:0++\.?+0*+|\.0++)[eE][+-]?[0-9]+"
_TINY_NUMBER = r"(?:[0-9]{1,9000}+(?:\.[0-9]*+)?|\.[0-9]++)[eE]-0*+[0-9]{5,}"
_ZERO_OR_UNDERFLOW_NUMBER = rf"\A[+-]?(?:{_ZERO_WITH_EXPONENT}|{_TINY_NUMBER})\z"
_CLOCK_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def clean_code(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to uppercase. Tabs and other whitespace are preserved."""
    return upper(trim(text))


def hash_prefixed_key(key: str) -> list[Column]:
    """Prefix a grouping key with its hash to speed up sort-based grouping.

    Spark sorts fastest on the first eight bytes of a key, and serial numbers often share them.
    """
    return [xxhash64(key), col(key)]


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    map_col = from_json(lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")
    return try_element_at(map_col, key)


def canonical(text: Column, spellings: Mapping[str, Iterable[str]]) -> Column:
    """Map ``text`` to its canonical value, ignoring case. Unknown spellings become null."""
    upper_text = upper(text)
    return coalesce(
        *(
            when(upper_text.isin([alias.upper() for alias in aliases]), value)
            for value, aliases in spellings.items()
        )
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_clock_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with optional ``T`` and microseconds, as ``timestamp_ntz``."""
    return when(text.rlike(_CLOCK_TIME), text.try_cast("timestamp_ntz"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number with optional sign, decimal point and exponent, rounding half away from zero.

    Exponents of more than four digits bypass the cast, which would take minutes to expand them or
    fail. Such a number either overflows or, like ``1e-999999999``, underflows to zero.
    """
    return coalesce(
        when(text.rlike(_NUMBER), text.try_cast(decimal_type)),
        when(text.rlike(_ZERO_OR_UNDERFLOW_NUMBER), lit(0).cast(decimal_type)),
    )
