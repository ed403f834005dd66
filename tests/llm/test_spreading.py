"""Test that small corpora are repartitioned across all cores and large ones are left unchanged."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import values
from yieldline.llm import spreading


@pytest.mark.parametrize(
    ("n_files", "min_task_bytes", "row_group_bytes", "dealt_out"),
    [
        (1, 100, 10**6, True),
        (1, 10**6, 10**6, False),
        (4, 100, 10**6, False),
        (1, 100, 100, False),
    ],
    ids=["few files", "tiny", "a file per core", "a row group per core"],
)
def test_repartitions_only_when_cores_would_be_idle(
    spark, monkeypatch, target, n_files, min_task_bytes, row_group_bytes, dealt_out
):
    monkeypatch.setattr(spreading, "MIN_TASK_BYTES", min_task_bytes)
    monkeypatch.setattr(spreading, "ROW_GROUP_BYTES", row_group_bytes)
    spark.range(0, 1000, 1, n_files).write.parquet(target)
    input_df = spark.read.parquet(target)
    result_df = spreading.repartition_if_needed(input_df)
    assert (result_df is not input_df) == dealt_out
    ids, partition_ids = zip(
        *values(result_df.withColumn("task", spark_partition_id()))
    )
    assert sorted(ids) == list(range(1000))
    assert not dealt_out or set(Counter(partition_ids).values()) == {250}
