"""Apply a stream's micro-batches to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from yieldline.parameters import require_positive
from yieldline.schema import Table
from yieldline.sources.scratch import scratch_scope
from yieldline.sources.warehouse import Warehouse

STATE_PARTITIONS = 4

_LAST_BATCH = "last_batch"


def create_streaming_session(
    spark: SparkSession, state_partitions: int = STATE_PARTITIONS
) -> SparkSession:
    """Return a copy of the session whose streams use ``state_partitions`` state store partitions.

    Every state partition commits files in every batch, and adaptive execution cannot coalesce them.
    For counts per period, the thousands of partitions that suit the test records would cost more
    than the aggregation itself. A stream's partition count is fixed when it first starts.
    """
    require_positive(state_partitions=state_partitions)
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def create_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[Warehouse, DataFrame], object],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch and publishes its changes.

    The batch id is published with ``table``, the stream's main output. If Spark replays a committed
    batch after a restart, it is only written to a no-op sink, to rebuild any streaming state.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        snapshot = Warehouse(warehouse.spark, warehouse.root)
        if batch_id <= snapshot.marks(table).get(_LAST_BATCH, -1):
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark):
            process_batch(snapshot, batch)
        snapshot.marks(table)[_LAST_BATCH] = batch_id
        snapshot.publish()

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_progress/{table.name}")
        .foreachBatch(process_batch_once)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, and stop once all available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()
