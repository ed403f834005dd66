"""Cluster near-duplicate documents using BagMinHash LSH over multisets of word shingles.

Documents that share an LSH bucket are candidates, and every edge is verified against the multisets.
Buckets are never capped or expanded into all pairs:

1. Deduplicate documents with identical multisets.
2. Verify each bucket's members against its most central member, which resolves large clusters.
3. In buckets that still span several clusters, use an exact overlap bound to prune clusters that
   share too little with any other, such as those that only have boilerplate in common.
4. Compare the remaining members against growing slices of the bucket, stopping once they join its
   largest cluster. Parity bitmaps filter out nearly all non-matches with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from yieldline.llm import arrays
from yieldline.llm.bag_minhash import compute_signatures
from yieldline.llm.tasks import (
    make_batched_udf,
    select_texts_with_id,
    materialize_rows,
    unique_column_name,
    workspace,
)
from yieldline.llm.words import (
    CASE_FOLDED,
    SHINGLE_WORDS,
    Words,
    sequence_hashes,
    shingles,
)
from yieldline.operators.components import connected_components
from yieldline.sources.scratch import materialize

_SLICE_MEMBERS = 256
_SLICE_GROWTH = 16
_BITS_PER_SHINGLE = 8


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = 26,
    band_size: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and cluster id count (``class_size``).

    Two documents are linked if the weighted Jaccard similarity of their shingle counts is at least
    ``threshold``. A cluster is a connected component, labeled with its smallest id. Words are split
    on ASCII whitespace, with A-Z lowercased. With the default bands, the false negative rate is
    three in 100,000 for pairs at similarity 0.8, and less than one in ten billion at 0.9.

    A text shorter than a shingle counts as one shingle, and all texts without words form one
    cluster. An id with several texts can match on any of them. Rows with a null id have no cluster.
    """
    with workspace(docs.sparkSession):
        edges = _find_similarity_edges(
            select_texts_with_id(docs), threshold, shingle_words, bands, band_size
        )
        members = materialize(connected_components(edges))
        cluster_stats = members.groupBy("component").agg(F.min("node"), count("*"))
        cluster_stats = materialize(
            cluster_stats.toDF("component", "class_id", "class_size")
        )
        clusters = materialize_rows(
            members.join(cluster_stats, "component").withColumnRenamed("node", "doc_id")
        )
    return (
        docs.select(col("doc_id").cast("long"))
        .join(clusters, "doc_id", "left")
        .select(
            "doc_id", coalesce("class_id", "doc_id").alias("class_id"), "class_size"
        )
        .fillna({"class_size": 1})
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each cluster and all rows with a null id.

    If several rows share a cluster's smallest id, keep the one whose text sorts last.
    """
    clusters = near_duplicate_classes(docs, **settings)
    duplicate_ids = clusters.filter(col("class_id") != col("doc_id")).select("doc_id")
    row_number_col = unique_column_name(docs, "place")
    id_window = Window.partitionBy("doc_id")
    deduplicated = (
        docs.filter(col("doc_id").isNotNull())
        .join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")
        .withColumn(row_number_col, row_number().over(id_window.orderBy(desc("text"))))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _find_similarity_edges(
    texts: DataFrame, threshold: float, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) to connect every similar candidate pair."""
    spark = texts.sparkSession
    sketch_fn = partial(_sketch_texts, shingle_words, bands, band_size)
    sketch_fn = make_batched_udf(
        spark, sketch_fn, "digest binary, buckets array<long>", 1 << 18
    )
    sketches = texts.select("doc_id", sketch_fn("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    sketches = materialize(sketches)
    agg_exprs = F.min("doc_id").alias("original"), first("buckets").alias("buckets")
    canonical_docs = materialize(sketches.groupBy("digest").agg(*agg_exprs))
    exact_edges = (
        sketches.join(canonical_docs, "digest")
        .select("doc_id", "original")
        .toDF("a", "b")
    )

    bucket_entries = canonical_docs.select("original", explode("buckets")).toDF(
        "doc_id", "bucket"
    )
    candidates, non_leaders = _assign_bucket_leaders(bucket_entries)
    bag_udf = make_batched_udf(
        spark, partial(_numbered_shingles, shingle_words), "array<long>"
    )
    texts = texts.join(candidates.hint("shuffle_hash"), "doc_id", "left_semi")
    bags = materialize(texts.select("doc_id", bag_udf("text").alias("bag")))
    leader_edges = _filter_similar_pairs(
        non_leaders.select("doc_id", "leader").toDF("a", "b"), bags, threshold
    )
    clusters = materialize(connected_components(leader_edges).toDF("doc_id", "class"))

    members = _prune_candidate_members(
        _filter_multi_cluster_buckets(non_leaders, clusters), bags, threshold
    )
    return reduce(
        DataFrame.union,
        _iter_cross_cluster_edges(members, bags, threshold),
        exact_edges.union(clusters),
    )


def _assign_bucket_leaders(bucket_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents in shared buckets, and the non-leader members with their ``leader``.

    A bucket's leader is the member with the highest centrality (total size of its buckets), since
    it is the most likely to match the others.
    """
    bucket_sizes = materialize(
        bucket_entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = materialize(bucket_entries.join(bucket_sizes, "bucket"))
    centrality = materialize(
        members.groupBy("doc_id").agg(F.sum("count").alias("centrality"))
    )
    leader = max_by("doc_id", struct("centrality", "doc_id")).alias("leader")
    leaders = materialize(
        members.join(centrality, "doc_id").groupBy("bucket").agg(leader)
    )
    non_leaders = members.join(leaders, "bucket").filter(col("doc_id") != col("leader"))
    return centrality, materialize(non_leaders)


def _filter_similar_pairs(
    pairs: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct pairs (``a``, ``b``) that meet the similarity threshold.

    The join on ``b`` comes last so that partitions skewed by a hot key can be split.
    """
    overlap = F.size(array_intersect("bag_a", "bag_b"))
    return (
        pairs.distinct()
        .join(bags.toDF("a", "bag_a"), "a")
        .join(bags.toDF("b", "bag_b"), "b")
        .filter(
            _meets_jaccard_threshold(
                overlap, F.size("bag_a") + F.size("bag_b"), threshold
            )
        )
        .select(*pairs.columns)
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: float
) -> Column:
    """Check whether overlap / union is at least the threshold, using exact decimal arithmetic."""
    decimal_threshold = lit(threshold).cast("decimal(10,9)")
    return overlap * (1 + decimal_threshold) >= total_size * decimal_threshold


def _filter_multi_cluster_buckets(
    non_leaders: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return non-leader members and their ``class`` in buckets where they span several clusters."""
    members = materialize(
        non_leaders.filter(col("count") > 2)
        .join(clusters, "doc_id", "left")
        .select("bucket", "doc_id", coalesce("class", "doc_id").alias("class"))
    )
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("class") < F.max("class")).alias("mixed")
    )
    return materialize(
        members.join(materialize(bucket_flags.filter("mixed")), "bucket", "left_semi")
    )


def _compute_overlap_bounds(held: DataFrame) -> DataFrame:
    """Count the shingles each cluster shares with others, an upper bound on any such overlap."""
    cluster_shingles = held.select("class", explode("bag").alias("shingle")).distinct()
    only_cluster = when(count("*") == 1, F.min("class")).alias("class")
    unshared = (
        cluster_shingles.groupBy("shingle")
        .agg(only_cluster)
        .dropna()
        .select("class", lit(-1))
    )
    count_deltas = cluster_shingles.select("class", lit(1).alias("reach")).union(
        unshared
    )
    return materialize(count_deltas.groupBy("class").agg(F.sum("reach").alias("reach")))


def _prune_candidate_members(
    unsettled: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return members that could match a document in another cluster, with bucket statistics."""
    member_bags = bags.join(unsettled.select("doc_id", "class").distinct(), "doc_id")
    member_bags = materialize(member_bags.withColumn("size", F.size("bag")))
    size, max_overlap = col("size"), col("reach")
    candidates = member_bags.join(
        _compute_overlap_bounds(member_bags), "class"
    ).withColumn("reach", least(max_overlap, size))
    candidates = candidates.filter(
        _meets_jaccard_threshold(max_overlap, size + max_overlap, threshold)
    )
    members = materialize(
        unsettled.join(candidates.select("doc_id", size, max_overlap), "doc_id")
    )
    bucket_stats = materialize(
        members.groupBy("bucket", "class")
        .agg(
            count("*").alias("n"),
            F.min(size).alias("smallest"),
            F.sum(size).alias("total"),
        )
        .groupBy("bucket")
        .agg(
            max_by("class", struct("n", "class")).alias("largest"),
            count("*").alias("n_classes"),
            ceil(F.sum("n") / _SLICE_MEMBERS).alias("n_slices"),
            F.min("smallest").alias("smallest"),
            ceil(_BITS_PER_SHINGLE / 64 * F.sum("total") / F.sum("n")).alias(
                "bitmap_words"
            ),
        )
        .filter(col("n_classes") > 1)
    )
    bitmap_udf = make_batched_udf(
        bags.sparkSession, _build_parity_bitmaps, "array<long>"
    )
    member = struct(
        "doc_id",
        "class",
        size,
        max_overlap,
        bitmap_udf("bag", "bitmap_words").alias("bitmap"),
    )
    return materialize(
        members.join(bucket_stats, "bucket")
        .filter(
            _meets_jaccard_threshold(max_overlap, size + col("smallest"), threshold)
        )
        .join(member_bags.drop("class"), ["doc_id", "size"])
        .select("bucket", "largest", "n_slices", member.alias("member"))
    )


def _iter_cross_cluster_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> Iterator[DataFrame]:
    """Yield batches of verified edges from members outside each bucket's largest cluster."""
    slice_id = pmod(xxhash64("bucket", "member.doc_id"), "n_slices")
    candidates = members.select("bucket", slice_id, "member").toDF(
        "bucket", "slice", "b"
    )
    probes = members.withColumn("class", col("member.class")).filter("class != largest")

    # Each differing bit implies a shingle in only one bag, so Hamming distance bounds the overlap.
    bit_diffs = zip_with(
        "a.bitmap", "b.bitmap", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    total_size = col("a.size") + col("b.size")
    twice_max_overlap = aggregate(
        bit_diffs, total_size, lambda acc, n_bits: acc - n_bits
    )
    is_candidate_pair = (
        (col("a.class") != col("b.class"))
        & _meets_jaccard_threshold(least("a.reach", "b.reach"), total_size, threshold)
        & _meets_jaccard_threshold(twice_max_overlap, 2 * total_size, threshold)
    )

    start, end = 0, _SLICE_GROWTH
    while not (probes := probes.filter(col("n_slices") > start)).isEmpty():
        slices = explode(sequence(lit(start), least(lit(end), "n_slices") - 1))
        pairs = (
            probes.select("bucket", slices.alias("slice"), col("member").alias("a"))
            .join(
                candidates.filter(col("slice").between(start, end - 1)),
                ["bucket", "slice"],
            )
            .filter(is_candidate_pair)
            .select("a.doc_id", "b.doc_id", "a.class", "b.class")
        )
        edges = materialize(
            _filter_similar_pairs(
                pairs.toDF("a", "b", "class", "largest"), bags, threshold
            )
        )
        yield edges.select("a", "b")
        probes = probes.join(edges, ["class", "largest"], "left_anti")
        start, end = end, end * _SLICE_GROWTH


def _build_parity_bitmaps(bags: pa.ListArray, n_words: pa.Array) -> pa.ListArray:
    """Hash each bag into a bitmap of ``n_words`` 64-bit words, setting bits with odd hit counts."""
    offsets = arrays.sizes_to_offsets(n_words)
    bag_indices = arrays.parent_indices(arrays.get_list_offsets(bags))
    bit_indices = (
        64 * offsets[bag_indices]
        + bags.flatten().to_numpy() % (64 * np.diff(offsets))[bag_indices]
    )
    parity = np.bincount(bit_indices, minlength=64 * offsets[-1]) & 1
    return arrays.lists_of(np.packbits(parity).view(np.int64), offsets)


def _sorted_shingles(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts, CASE_FOLDED)
    word_hashes = words.hashes()
    shingle_hashes, offsets = shingles(word_hashes, words.bounds, shingle_words)
    bags = [np.sort(bag) for bag in np.split(shingle_hashes, offsets[1:-1])]
    for i in np.flatnonzero(words.counts < shingle_words):
        doc_hashes = np.append(
            word_hashes[words.bounds[i] : words.bounds[i + 1]], arrays.GOLDEN_RATIO_64
        )
        bags[i] = sequence_hashes(doc_hashes, len(doc_hashes))
    return bags


def _count_distinct_elements(
    bags: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct elements, their counts and per-bag offsets for sorted, non-empty bags."""
    elements = np.concatenate(bags)
    offsets = arrays.sizes_to_offsets(list(map(len, bags)))
    is_run_start = np.ones(len(elements) + 1, bool)
    is_run_start[1:-1] = elements[1:] != elements[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        elements[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _sketch_texts(
    shingle_words: int, bands: int, band_size: int, texts: pa.Array
) -> pa.Array:
    bags = _sorted_shingles(shingle_words, texts)
    signatures = compute_signatures(
        *_count_distinct_elements(bags), bands * band_size
    ).view(np.uint64)
    band_hashes = arrays.rehash(
        signatures.reshape(-1, band_size, bands), np.arange(bands)
    )
    buckets = (
        sequence_hashes(band_hashes.transpose(1, 0, 2), band_size)
        .ravel()
        .view(np.int64)
    )
    return arrays.make_struct_array(
        digest=pa.array(map(xxhash.xxh3_128_digest, bags), pa.binary()),
        buckets=arrays.lists_of(buckets, bands * np.arange(len(bags) + 1)),
    )


def _numbered_shingles(shingle_words: int, texts: pa.Array) -> pa.ListArray:
    """Encode each shingle multiset as a set by hashing every shingle with its occurrence index."""
    elements, counts, offsets = _count_distinct_elements(
        _sorted_shingles(shingle_words, texts)
    )
    occurrence_hashes = arrays.rehash(
        np.repeat(elements, counts), arrays.concat_ranges(0, counts)
    )
    return arrays.lists_of(
        occurrence_hashes.view(np.int64), arrays.sizes_to_offsets(counts)[offsets]
    )
