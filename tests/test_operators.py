"""Test distributed operators against brute-force references, using hot keys and small chunks."""

from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import values
from yieldline.functions.exact import integer_divide
from yieldline.operators.components import connected_components
from yieldline.operators.dedup import flag_duplicates, keep_first, rank_copies
from yieldline.operators.ordering import (
    with_range_partitions,
    with_position,
    with_running_aggregate,
    with_trailing_sum,
)
from yieldline.operators.quantiles import quantile, ranks_near_quantile, with_ranks
from yieldline.operators.sampling import stratified_sample


def make_skewed_rows(keys=("hot", "hot", "hot", "a", "b", "")):
    rng = Random(1)
    ids = rng.sample(range(-300, 900), 400)
    return [(i, rng.choice(keys), rng.randint(-20, 20)) for i in ids] + [
        (1000, "single", 3)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row_id, key, value in sorted(rows, key=lambda row: row[0]):
        groups[key].append((row_id, value))
    return groups


def create_df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, key string, value bigint")


def test_keep_first(spark):
    rows = make_skewed_rows(("hot", "hot", "a", None))
    deduplicated_ids = values(keep_first(create_df(spark, rows), "key", "id"), "id")
    assert sorted(deduplicated_ids) == sorted(
        group[0][0] for group in group_by_key(rows).values()
    )


def test_flag_duplicates_checks_existing_keys_and_ignores_ineligible_rows(spark):
    rows = [(1, "a", 0), (2, "a", 1), (3, "a", 1), (4, "b", 1), (5, "c", 1)]
    existing_keys = spark.createDataFrame([("b",), ("b",), ("z",)], "key string")
    flagged_df = flag_duplicates(
        create_df(spark, rows), "key", "id", "late", col("value") == 1, existing_keys
    )
    assert dict(values(flagged_df, "id", "late")) == {
        1: False,
        2: False,
        3: True,
        4: True,
        5: False,
    }


@pytest.mark.parametrize(("n_ranges", "id_step"), [(1, 1), (23, 1), (23, 10**15)])
def test_rank_copies(spark, configure, n_ranges, id_step):
    configure({"spark.sql.shuffle.partitions": n_ranges})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (i * id_step, *rest)
        for i, *rest in make_skewed_rows(("hot", "hot", "a", "", None))
    ]
    expected = {
        (row_id, key, rank, group[0][0], len(group))
        for key, group in group_by_key(rows).items()
        for rank, (row_id, _) in enumerate(group, 1)
    }
    result = values(rank_copies(create_df(spark, rows), "key", "id"))
    assert len(result) == len(rows) and set(result) == expected


def test_range_partitions_are_balanced_for_hot_key_with_skewed_ids(spark, configure):
    configure({"spark.sql.shuffle.partitions": "10"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i**6, "hot", 0) for i in range(1000)]
    sizes = Counter(
        values(with_range_partitions(create_df(spark, rows), "key", "id"), "_range")
    )
    assert len(sizes) == 10 and max(sizes.values()) < 150


@pytest.mark.parametrize("length", [1, 5, 40])
def test_positions_and_trailing_sums_across_range_partitions(spark, configure, length):
    configure({"spark.sql.shuffle.partitions": "13"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_skewed_rows()
    numbered_df = with_position(create_df(spark, rows), ["key"], ["id"], "place")
    summed_df = with_trailing_sum(
        numbered_df, ["key"], "place", col("value"), length, "total", 8
    )
    assert sorted(values(summed_df, "id", "place", "total")) == sorted(
        (
            row_id,
            position,
            sum(value for _, value in group[max(position - length, 0) : position]),
        )
        for group in group_by_key(rows).values()
        for position, (row_id, _) in enumerate(group, 1)
    )


@pytest.mark.parametrize(("combine", "in_python"), [(F.sum, int.__add__), (F.min, min)])
def test_running_aggregate_accumulates_across_chunks(spark, combine, in_python):
    rows = make_skewed_rows(("hot", "hot", "a", None))
    chunk_id = integer_divide(col("id"), 25)
    result = with_running_aggregate(
        create_df(spark, rows),
        ["key"],
        ["id"],
        chunk_id,
        {"so_far": col("value")},
        combine,
    )
    expected = []
    for group in group_by_key(rows).values():
        ids, group_values = zip(*group)
        expected += zip(ids, accumulate(group_values, in_python))
    assert sorted(values(result, "id", "so_far")) == sorted(expected)


@pytest.mark.parametrize("fraction", [0, 0.5, 0.95, 1])
def test_quantiles_match_numpy(spark, fraction):
    rows = make_skewed_rows() + [(2000, "pair", -100), (2001, "pair", 7)]
    df = create_df(spark, rows)
    histogram = df.groupBy("key", "value").agg(F.count("*").alias("frequency"))
    expected = {
        key: np.quantile([value for _, value in group], fraction)
        for key, group in group_by_key(rows).items()
    }
    for ranked_df in (
        with_ranks(histogram, ["key"], "value"),
        ranks_near_quantile(df, ["key"], "value", fraction, band_width=3),
    ):
        result = ranked_df.groupBy("key").agg(
            quantile("value", fraction).cast("double").alias("q")
        )
        assert dict(values(result)) == pytest.approx(expected)


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = Random(2).sample(range(-1000, 1000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:]
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star), (5000, 5000)]
    edges += [*zip(ring, ring[1:] + ring[:1])] * 2
    components = defaultdict(list)
    for node, label in values(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, ring))
    )


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    rows = [(i, "hot" if i > 11 else "ab"[i == 0], 0) for i in range(20_000)]

    def draw_sample(rows, seed):
        return sorted(
            values(stratified_sample(create_df(spark, rows), ["key"], "id", 10, seed))
        )

    sample = draw_sample(rows, seed=1)
    stratum_sizes = Counter(key for _, key, _ in rows)
    assert Counter(row[0] for row in sample) == {
        key: ceil(n / 10) for key, n in stratum_sizes.items()
    }
    assert sample == draw_sample(rows[::-1], seed=1)
    assert sample != draw_sample(rows, seed=2)
    quartile_counts = Counter(row[1] // 5000 for row in sample)
    assert all(420 < count < 580 for count in quartile_counts.values())
