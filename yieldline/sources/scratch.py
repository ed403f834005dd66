"""Store intermediate results on shared storage so that they survive executor loss.

All data is written to folders that this application creates under ``spark.checkpoint.dir``. Only
those folders are ever deleted.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from yieldline.sources.files import Files

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. In local mode, create a temporary one if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="yieldline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/yieldline-{label}-{uuid4().hex}"
    fs = Files(spark, folder)
    fs.make_folder(folder)
    fs.remove_at_exit(folder)
    return folder


def materialize(df: DataFrame, repetitive: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage and freezes non-deterministic values. It also gives Spark accurate
    size statistics, so a join broadcasts the result only if it is small, and can split skewed
    partitions otherwise.

    Dictionary encoding is enabled only for the low-cardinality columns listed in ``repetitive``.
    For other columns, it costs more than it saves on data that is read only once or twice.
    """
    spark = df.sparkSession
    path = (
        f"{_active_scope.get() or create_scratch_folder(spark, 'step')}/{uuid4().hex}"
    )
    encoding_options = {
        f"parquet.enable.dictionary#{name}": True for name in repetitive
    }
    df.write.option("parquet.enable.dictionary", False).options(
        **encoding_options
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder for results materialized in the block, and delete it on exit."""
    folder = create_scratch_folder(spark, "steps")
    token = _active_scope.set(folder)
    try:
        yield folder
    finally:
        _active_scope.reset(token)
        Files(spark, folder).remove(folder)
