"""Run vectorised Python UDFs on executors and materialise an operator's intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from yieldline.sources.files import Files
from yieldline.sources.scratch import create_scratch_folder, scratch_scope

# Sized so that the arrays derived from one batch of text fit in the CPU cache.
BATCH_BYTES = 1 << 20

# Estimated size of a list element, and fixed overhead per row, including empty rows.
_ITEM_BYTES, _ROW_BYTES = 32, 256

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ship_lock = Lock()


def whole_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and valid UTF-8 ``text``, dropping rows with a null ID."""
    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.filter(col("doc_id").isNotNull())


def make_batched_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create a UDF from ``func``, which takes Arrow arrays and returns one value per row.

    The first argument must be a string, binary or list column. Each call receives about
    ``batch_bytes`` of it, split on row boundaries. The UDF is marked nondeterministic so that Spark
    does not re-evaluate it in filters on its result.
    """
    ship_library(spark)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices_by_size(columns[0], batch_bytes):
                yield func(*(column[row_slice] for column in columns))

    evaluate.__name__ = getattr(func, "func", func).__name__
    return arrow_udf(evaluate, result_type).asNondeterministic()


def slices_by_size(column: pa.Array, batch_bytes: int) -> list[slice]:
    """Return contiguous row slices that split a column into batches of about ``batch_bytes``."""
    length_func, item_bytes = (pc.binary_length, 1)
    if pa.types.is_list(column.type):
        length_func = pc.list_value_length
        item_bytes = _ITEM_BYTES
    row_sizes = (
        item_bytes * length_func(column).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_BYTES
    )
    batch_ids = np.cumsum(row_sizes) // batch_bytes
    offsets = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(column)]
    return [slice(start, end) for start, end in zip(offsets, offsets[1:])]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Provide a scratch folder and clean up an operator's intermediate files.

    Shuffle files are deleted as soon as their step is written, and materialised steps when the
    block exits. Use ``materialize_rows`` without ``within`` for results that must outlive the block.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark) as folder:
            yield folder
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize_rows(
    rows: DataFrame, within: str | None = None, **options: object
) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back.

    The files last as long as the ``within`` workspace, or the application if none is given.
    """
    path = (
        f"{within or create_scratch_folder(rows.sparkSession, 'result')}/{uuid4().hex}"
    )
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    with _ship_lock:
        _ship_once(spark.sparkContext.applicationId)


@cache
def _ship_once(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{application_id}.zip"
    Files(spark, path).write_bytes(path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
