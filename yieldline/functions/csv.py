"""Lossless parsing of a CSV line into fields.

Spark's CSV reader is lossy on malformed lines: it skips tab-only lines and leaks the quote
character of a truncated field. The raw layer must preserve the original values in both cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)

# A field follows a comma and may start with a quoted section, where "" is an escaped quote.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',(?:"({_QUOTED_TEXT})"?+)?+([^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. An unclosed quote runs to the end of the line."""
    prefixed_line = concat(lit(","), line)
    parsed_fields = zip_with(
        regexp_extract_all(prefixed_line, lit(_FIELD), 1),
        regexp_extract_all(prefixed_line, lit(_FIELD), 2),
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))
