"""Replay stored tables through a stream, to backfill its output tables from historical data.

Rerunning a backfill with the same folder resumes where it was interrupted, and then replays only
the rows added to the table since.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from yieldline.functions.exact import integer_divide, to_wide_integer
from yieldline.operators.checks import CheckFailed
from yieldline.parameters import require_positive
from yieldline.schema import Table
from yieldline.sources.csv_files import list_delivered_files, restore_files
from yieldline.sources.files import Files
from yieldline.sources.scratch import materialize
from yieldline.sources.warehouse import Warehouse
from yieldline.streaming.runner import run_until_caught_up

_RUN_PREFIX = "run_"
_RANGE_COLUMN = "range"

# One task reads a whole row group. At Parquet's default size, a batch has too few to use all cores.
_ROW_GROUP_BYTES = 8 << 20


def read_table_stream(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read the Parquet files that arrive anywhere under ``folder`` as a stream."""
    return spark.readStream.schema(table.ddl).parquet(folder, recursiveFileLookup=True)


def backfill(
    source: Warehouse,
    table: Table,
    folder: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    batches: int,
    in_id_order: bool = False,
) -> None:
    """Replay ``table`` through the stream from ``build_writer``, split into ``batches`` id ranges.

    Spark orders files only by modification time. To preserve id order, the ranges are written to a
    staging folder, and each is moved to the watched folder once the previous range is processed.

    A stream cannot retract rows, so the backfill fails if a queued row was deleted or updated.
    With ``in_id_order``, it also fails if a new row has an id below the highest queued id.
    """
    require_positive(batches=batches)
    fs = Files(source.spark, folder)
    staging_dir = f"{folder}/waiting"
    watched_dir = f"{folder}/watched"

    def list_runs() -> list[str]:
        return [name for name in fs.names(staging_dir) if name.startswith(_RUN_PREFIX)]

    rows, (id_col,) = source.read(table), table.key
    if list_runs():
        queued = source.spark.read.schema(table.ddl).parquet(
            folder, recursiveFileLookup=True
        )
        rows = _filter_unqueued_rows(rows, queued, table, in_id_order)
    _queue_ranges(
        rows, id_col, batches, f"{staging_dir}/{_RUN_PREFIX}{len(list_runs()):09d}"
    )
    if not fs.exists(watched_dir):
        fs.make_folder(watched_dir)

    writer = build_writer(read_table_stream(source.spark, table, watched_dir))
    if fs.names(watched_dir):
        run_until_caught_up(writer)
    for run in list_runs():
        for name in fs.names(f"{staging_dir}/{run}"):
            if name.startswith(_RANGE_COLUMN):
                fs.move(f"{staging_dir}/{run}/{name}", f"{watched_dir}/{run}/{name}")
                run_until_caught_up(writer)


def backfill_files(
    archive: DataFrame,
    folder: str,
    build_writer: Callable[[str], DataStreamWriter],
    batches: int,
) -> None:
    """Restore the archived files not yet replayed, and stream them in roughly ``batches`` batches.

    ``build_writer`` builds the stream over a watched folder. Files are moved there in name order,
    each with all its parts at once, so that no file is split across batches.
    """
    require_positive(batches=batches)
    spark = archive.sparkSession
    fs = Files(archive.sparkSession, folder)
    staging_dir = f"{folder}/waiting/{uuid4().hex}"
    watched_dir = f"{folder}/watched"
    if not fs.exists(watched_dir):
        fs.make_folder(watched_dir)
    writer = build_writer(watched_dir)
    if fs.names(watched_dir):
        run_until_caught_up(writer)
        archive = archive.join(
            materialize(list_delivered_files(spark, watched_dir)), "file_name", "anti"
        )

    restore_files(archive, staging_dir)
    names = sorted((name for name in fs.names(staging_dir) if "=" in name), key=unquote)
    files_per_batch = ceil(len(names) / batches)
    for file_number, name in enumerate(names, 1):
        fs.move(f"{staging_dir}/{name}", f"{watched_dir}/{name}")
        if file_number % files_per_batch == 0 or file_number == len(names):
            run_until_caught_up(writer)


def _filter_unqueued_rows(
    rows: DataFrame, queued: DataFrame, table: Table, in_id_order: bool
) -> DataFrame:
    (id_col,) = table.key
    source_hashes, queued_hashes = (
        df.select(id_col, xxhash64(*table.columns)) for df in (rows, queued)
    )
    if missing_row := queued_hashes.subtract(source_hashes).first():
        raise CheckFailed(
            f"{table.name} lost or changed {id_col} {missing_row[0]}; use a new target"
        )
    new_rows = materialize(rows.join(queued, id_col, "left_anti"))
    if in_id_order and (
        late_row := new_rows.filter(
            col(id_col) < queued.agg(F.max(id_col)).scalar()
        ).first()
    ):
        raise CheckFailed(
            f"{id_col} {late_row[id_col]} is below ids already sent; use a new target"
        )
    return new_rows


def _queue_ranges(
    rows: DataFrame, id_col: str, num_ranges: int, queue_dir: str
) -> None:
    min_id, max_id = rows.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return
    range_index = integer_divide(
        to_wide_integer(id_col) - min_id, (max_id - min_id) // num_ranges + 1
    )
    writer = (
        rows.withColumn(_RANGE_COLUMN, lpad(range_index.cast("string"), 6, "0"))
        .write.option("parquet.enable.dictionary", False)
        .option("parquet.block.size", _ROW_GROUP_BYTES)
        .partitionBy(_RANGE_COLUMN)
    )
    _write_atomically(rows.sparkSession, queue_dir, writer.parquet)


def _write_atomically(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden temporary folder, then rename it to ``folder``."""
    temp_dir = f"{folder.rpartition('/')[0]}/_draft-{uuid4().hex}"
    write(temp_dir)
    Files(spark, folder).move(temp_dir, folder)
