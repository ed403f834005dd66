"""Read CSV files with headers, one record per line, and number the records in arrival order.

An input is either a single file or a ``file_name=<name>`` folder of part files, each with a header
and ordered by path. Part files are used when a file is too large for one task to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    size,
    spark_partition_id,
    substring_index,
    trim,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from yieldline.functions.csv import split_fields
from yieldline.functions.exact import integer_divide
from yieldline.functions.text import blank_to_null
from yieldline.sources.scratch import materialize

_PARTS_FOLDER_PATTERN = r".*/file_name=([^/]*)/"
_SPLIT_KEY = ["path", "split_start"]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Recursively read the lines under ``path``, each with its file path and split offset."""
    lines = reader.schema("value string").text(path, recursiveFileLookup=True)
    return lines.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def number_records(lines: DataFrame, after: int = 0) -> DataFrame:
    """Drop each file's first line and blank lines, and number the rest by file name and position.

    The text is neither sorted nor shuffled. Each task numbers the lines of its splits as it reads
    them, and a cumulative sum of per-split counts gives each split's offset. Returns
    ``record_no`` (consecutive, starting at ``after`` + 1), ``file_name`` and ``line``.
    """
    # The counter inside ``when`` increments only on non-blank lines.
    position_columns = {
        "task": spark_partition_id(),
        "line_id": monotonically_increasing_id(),
        "position": when(_is_non_blank_line(), monotonically_increasing_id()),
    }
    lines = materialize(lines.withColumns(position_columns), repetitive=["path"])
    has_non_blank_header = (col("split_start") == 0) & min_by(
        "position", "line_id"
    ).isNotNull()
    first_position = F.min("position") + has_non_blank_header.cast("int")
    record_count = col("last") - col("first") + 1
    last_record_no = after + F.sum(record_count).over(
        Window.orderBy("file_name", *_SPLIT_KEY)
    )
    split_offsets = (
        lines.groupBy("task", *_SPLIT_KEY)
        .agg(first_position.alias("first"), F.max("position").alias("last"))
        .withColumn("file_name", _file_name(col("path")))
        .withColumn("shift", last_record_no - col("last"))
        .drop(*_SPLIT_KEY)
    )
    return (
        lines.join(materialize(split_offsets), "task")
        .filter(col("position").between(col("first"), col("last")))
        .select(
            (col("position") + col("shift")).alias("record_no"), "file_name", "line"
        )
    )


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read and number the records of the CSV files at or under ``path``."""
    return number_records(scan_lines(spark.read, path))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines, returning ``file_name`` and ``line``.

    Use this when record order does not matter.
    """
    line_no = row_number().over(Window.partitionBy(_SPLIT_KEY).orderBy("position"))
    return (
        lines.withColumn("position", monotonically_increasing_id())
        .withColumn("is_header", (col("split_start") == 0) & (line_no == 1))
        .filter(~col("is_header") & _is_non_blank_line())
        .select(_file_name(col("path")).alias("file_name"), "line")
    )


def list_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` of each file or part file under ``folder`` without reading it."""
    listing = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return listing.select(_file_name(col("_metadata.file_path")).alias("file_name"))


def parse_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add one string column per field name, matched by position. Empty fields become null.

    A line with the wrong field count is flagged as ``malformed_record`` and its fields are null.
    """
    fields = col("fields")
    is_well_formed = size(fields) == len(field_names)
    columns = {
        name: when(is_well_formed, blank_to_null(fields[i]))
        for i, name in enumerate(field_names)
    }
    return (
        records.withColumn("fields", split_fields(col("line")))
        .withColumns({**columns, "malformed_record": ~is_well_formed})
        .drop("fields")
    )


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = 500_000
) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) back as CSV files.

    Each file becomes a folder of part files so that large files are written in parallel. A part
    that does not start with the original header gets a placeholder header containing the file name.
    """
    part = lpad(
        integer_divide(col("line_no") - 1, lines_per_part).cast("string"), 19, "0"
    )
    part_window = Window.partitionBy("file_name", "part").orderBy("line_no")
    header = when(
        (row_number().over(part_window) == 1) & (col("line_no") != 1),
        concat(lit("part of "), url_encode("file_name")),
    )
    (
        archive.withColumn("part", part)
        .withColumn("value", concat_ws("\n", header, "line_text"))
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "value")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )


def _is_non_blank_line() -> Column:
    return trim("line") != ""


def _file_name(path: Column) -> Column:
    """Extract the original file name. Paths are URL-encoded once, partition folder names twice."""
    path = _url_decode(path)
    return when(
        path.rlike(_PARTS_FOLDER_PATTERN),
        _url_decode(regexp_extract(path, _PARTS_FOLDER_PATTERN, 1)),
    ).otherwise(substring_index(path, "/", -1))


def _url_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
