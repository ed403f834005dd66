"""Repartition tables stored as a few small files to increase parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Parquet files can only be split at row group boundaries; writers target this row group size.
ROW_GROUP_BYTES = 128 << 20

# Minimum input size that justifies the overhead of launching a task.
MIN_TASK_BYTES = 512 << 10


def repartition_if_needed(stored: DataFrame) -> DataFrame:
    """Repartition a file-backed table evenly if scanning it would leave cores idle.

    This is only worthwhile before work that costs far more per row than a shuffle, such as hashing
    or tokenizing. A table with at least one file or one row group's worth of bytes per core is
    returned unchanged, so large tables are never shuffled. The rows are the same either way, and
    the check reads only metadata.
    """
    n_cores = stored.sparkSession.sparkContext.defaultParallelism
    n_files = len(stored._jdf.inputFiles())
    scan = stored._jdf.queryExecution().analyzed().collectLeaves().head()
    n_bytes = int(scan.stats().sizeInBytes())
    n_tasks = min(n_cores, n_bytes // MIN_TASK_BYTES)
    n_input_splits = max(n_files, n_bytes // ROW_GROUP_BYTES)
    return stored.repartition(n_tasks) if n_input_splits < n_tasks else stored
