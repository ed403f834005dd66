"""Land tester exports in the raw layer as unmodified text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when

from yieldline.schema import EXPORT_FIELDS
from yieldline.sources.csv_files import parse_fields


def stage_records(records: DataFrame) -> DataFrame:
    """Convert numbered CSV records to raw rows.

    A line without exactly 15 fields is preserved verbatim in ``raw_line``.
    """
    return parse_fields(records, EXPORT_FIELDS).select(
        col("record_no").alias("raw_id"),
        "file_name",
        *EXPORT_FIELDS,
        current_timestamp().alias("loaded_at"),
        "malformed_record",
        when(col("malformed_record"), col("line")).alias("raw_line"),
    )
