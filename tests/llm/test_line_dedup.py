"""Tests for the perfect hash index and its broadcast and shuffle lookup paths."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, posexplode, spark_partition_id

from tests.compare import collect_records, values
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from yieldline.llm import line_dedup
from yieldline.llm.line_dedup import build_line_index, drop_repeated_lines
from yieldline.llm.perfect_hash import PerfectHash


@pytest.mark.parametrize("count", [1, 2, 63, 20_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    keys[::2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(
        PerfectHash(perfect_hash.bits, perfect_hash.level_sizes).slots(keys)
    ) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 192


@pytest.mark.parametrize("settings", [{}, {"max_broadcast_bytes": 0, "task_lines": 7}])
def test_line_dedup_matches_brute_force(spark, settings):
    rng = Random(0)
    line_pool = [generate_prose(5, seed) for seed in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 3
    variants = (str, str.upper, " {}\t\r".format)
    rows = [
        (doc_id, "\n".join(rng.choice(variants)(line) for line in lines))
        for doc_id in range(-5, 60)
        for lines in [[line_pool[0], *rng.choices(line_pool, k=5), line_pool[0]]]
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, line_pool[0]),
        (70, generate_prose(9, -1)),
    ]
    rows += [(71, generate_prose(9, -1))] * 3
    ids, texts = zip(*rows)

    result = collect_records(
        drop_repeated_lines(create_documents_df(spark, texts, ids), **settings)
    )
    expected = dict(zip(rows, brute_force.remove_repeated_lines(rows)))
    assert len(result) == len(rows)
    for row in result:
        expected_lines = expected[row["doc_id"], row["text"]]
        assert row["kept_text"] == "\n".join(expected_lines)
        assert row["n_lines"] == (row["text"] or "").count("\n") + 1
        assert row["n_dropped"] == row["n_lines"] - len(expected_lines)


def test_small_index_lookup_avoids_shuffle(spark, capsys):
    drop_repeated_lines(
        create_documents_df(spark, [generate_prose(9, 1)] * 3)
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_writes_one_file_per_full_shard(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MIN_SHARDS", 1)
    text = "\n".join(generate_prose(8, seed) for seed in range(200))
    index = build_line_index(
        create_documents_df(spark, [text, text]), min_chars=20, shard_lines=20
    )
    assert (
        len(index.shards.inputFiles()) == index.shards.count() == index.n_shards == 11
    )


def test_hot_shard_replication_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = [1, 2, 4, 10, 2_000]
    shards_df = spark.range(1).select(posexplode(lit(sizes).cast("array<long>")))
    replicas_df = line_dedup._replicate_shards_by_salt(
        shards_df.toDF("shard", "n"), col("n")
    )
    actual = values(
        replicas_df.select("shard", "lane", spark_partition_id().alias("task"))
    )
    expected = [
        (shard, salt) for shard, size in enumerate(sizes) for salt in range(size)
    ]
    assert sorted((shard, salt) for shard, salt, _ in actual) == expected
    assert max(Counter(task for *_, task in actual).values()) < 500
