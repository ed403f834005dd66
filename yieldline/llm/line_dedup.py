"""Deduplicate lines across documents using a sharded minimal perfect hash index.

Lines are shuffled only as 128-bit hashes. Documents are counted per hash, and repeated hashes are
partitioned into shards. In each shard, a perfect hash maps a line to its fingerprint, document
count and the id of the document that retains it (``keeper``), using 20 bytes per line. Unique lines
need no slot because they fail the fingerprint check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from yieldline.llm import arrays
from yieldline.llm.perfect_hash import PerfectHash
from yieldline.llm.tasks import (
    make_batched_udf,
    materialize_rows,
    unique_column_name,
    whole_text,
    with_struct_fields,
    workspace,
)
from yieldline.sources.scratch import materialize

MIN_SHARDS = 64

_BATCH_BYTES = 8 << 20
_SLOT_DTYPE = np.dtype([("fingerprint", "<u8"), ("n_docs", "<u4"), ("keeper", "<i8")])
_SHARD_SCHEMA = (
    "shard long, n_probes long, bits binary, level_sizes array<long>, slots binary"
)
_RESULT_SCHEMA = "n_lines long, n_dropped long, kept_text string"


@dataclass(frozen=True)
class LineIndex:
    """Materialized index of a corpus's ``n_lines`` repeated lines, with one row per shard."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_chars: int

    @property
    def n_bytes(self) -> int:
        """Estimated in-memory size of all shards, allowing one byte per line for the perfect hash."""
        return self.n_lines * (_SLOT_DTYPE.itemsize + 1)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 3,
    min_chars: int = 20,
    max_broadcast_bytes: int = 128 << 20,
    task_lines: int = 1 << 20,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and ``kept_text``.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least ``min_chars`` characters and appears in ``min_docs`` or more documents, the line
    is kept only in the document with the largest ``doc_id``.

    An index of up to ``max_broadcast_bytes`` is broadcast, so no text is shuffled. For a larger
    index, lookups are shuffled to their shards in groups of about ``task_lines``. Both strategies
    produce the same result.

    Null or empty text counts as one empty line. Rows with the same id count as one document. Rows
    with a null id are excluded from document counts and keep all their lines.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    index = build_line_index(docs, min_chars, task_lines)
    if index.n_bytes <= max_broadcast_bytes:
        return _dedup_with_broadcast(docs, index, min_docs)
    return _dedup_with_shuffle(docs, index, min_docs, task_lines)


def build_line_index(docs: DataFrame, min_chars: int, shard_lines: int) -> LineIndex:
    """Index the line keys found in two or more documents, with about ``shard_lines`` per shard.

    Each file is limited to one full shard's worth of lines. The Parquet writer and reader buffer
    rows by the hundred, and a hundred full shards would use 2 GB.
    """
    with workspace(docs.sparkSession):
        repeated_lines = materialize(
            _explode_line_hashes(docs, min_chars)
            .groupBy("high", "low")
            .agg(
                count_distinct("doc_id").alias("n_docs"),
                F.max("doc_id").alias("keeper"),
            )
            .filter(col("n_docs") > 1)
        )
        n_lines = repeated_lines.count()
        n_shards = max(MIN_SHARDS, n_lines // shard_lines + 1)
        by_shard = repeated_lines.withColumn("shard", pmod("high", n_shards)).groupBy(
            "shard"
        )
        shards_per_file = n_shards * shard_lines // (n_lines + 1)
        shards = materialize_rows(
            by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA),
            maxRecordsPerFile=shards_per_file,
        )
    return LineIndex(shards, n_shards, n_lines, min_chars)


class _LineBatch:
    """A batch of texts split into lines, with hashed ``keys`` for lines that meet ``min_chars``."""

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self._lines = line_lists.flatten()
        self._bounds = arrays.get_list_offsets(line_lists)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self._lines))
        self._keyed = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        key_bytes = keys.take(self._keyed).cast(pa.binary()).to_pylist()
        digests = b"".join(map(xxhash.xxh3_128_digest, key_bytes))
        self.keys = np.frombuffer(digests, "<u8").reshape(-1, 2)
        self.key_bounds = np.searchsorted(self._keyed, self._bounds)

    def without(self, drop_mask: np.ndarray) -> pa.StructArray:
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self._keyed[drop_mask]] = False
        kept_lines = arrays.lists_of(
            self._lines.filter(keep_mask),
            arrays.sizes_to_offsets(keep_mask)[self._bounds],
        )
        return arrays.make_struct_array(
            n_lines=np.diff(self._bounds),
            n_dropped=arrays.sums(~keep_mask, self._bounds),
            kept_text=pc.binary_join(kept_lines, "\n"),
        )


class _Shard:
    def __init__(self, stored: dict) -> None:
        self._hash = PerfectHash(bytes(stored["bits"]), stored["level_sizes"])
        self._slots = np.frombuffer(stored["slots"], _SLOT_DTYPE)

    def drops(self, keys: np.ndarray, doc_ids: np.ndarray, min_docs: int) -> np.ndarray:
        """Return a mask of keys that meet ``min_docs`` and are retained by a different document."""
        entries = self._slots[self._hash.slots(keys)]
        is_indexed = entries["fingerprint"] == keys[:, 1]
        return (
            is_indexed
            & (entries["n_docs"] >= min_docs)
            & (entries["keeper"] != doc_ids)
        )


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _explode_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(texts: pa.Array) -> pa.ListArray:
        lines = _LineBatch(texts, min_chars)
        high, low = lines.keys.view(np.int64).T
        return arrays.lists_of(
            arrays.make_struct_array(high=high, low=low), lines.key_bounds
        )

    return_type = "array<struct<high: long, low: long>>"
    hashes = make_batched_udf(docs.sparkSession, hash_lines, return_type, _BATCH_BYTES)(
        whole_text()
    )
    doc_hashes = docs.filter(col("doc_id").isNotNull()).select(
        _doc_id(), hashes.alias("hashes")
    )
    return doc_hashes.select("doc_id", inline("hashes"))


def _stack_hash_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack((lines["high"], lines["low"])).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _stack_hash_keys(lines)
    n_docs = lines["n_docs"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), _SLOT_DTYPE)
    slot_idx = perfect_hash.slots(keys)
    slots["fingerprint"][slot_idx] = keys[:, 1]
    slots["n_docs"][slot_idx] = np.minimum(n_docs, np.iinfo(np.uint32).max)
    slots["keeper"][slot_idx] = lines["keeper"].to_numpy()
    shard_row = {
        "shard": lines["shard"][0].as_py(),
        "n_probes": int(n_docs.sum()),
        "bits": perfect_hash.bits,
        "level_sizes": perfect_hash.level_sizes,
        "slots": slots.tobytes(),
    }
    return pa.Table.from_pylist([shard_row])


def _dedup_with_broadcast(
    docs: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    spark = docs.sparkSession
    shards_by_id = {row.shard: _Shard(row.asDict()) for row in index.shards.collect()}
    shards = spark.sparkContext.broadcast(
        [shards_by_id.get(shard_id) for shard_id in range(index.n_shards)]
    )
    dedup = partial(_dedup_batch, shards, index.min_chars, min_docs)
    dedup_udf = make_batched_udf(spark, dedup, _RESULT_SCHEMA, _BATCH_BYTES)
    return with_struct_fields(docs, dedup_udf(whole_text(), _doc_id()))


def _dedup_batch(
    shards: Broadcast[list],
    min_chars: int,
    min_docs: int,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> pa.StructArray:
    lines = _LineBatch(texts, min_chars)
    line_doc_ids = doc_ids.take(arrays.parent_indices(lines.key_bounds))
    filled_ids = line_doc_ids.fill_null(0).to_numpy()
    drop_mask = np.zeros(len(line_doc_ids), bool)
    for shard_id, key_idx in _group_indices(
        lines.keys[:, 0].view(np.int64) % len(shards.value)
    ):
        if shard := shards.value[shard_id]:
            drop_mask[key_idx] = shard.drops(
                lines.keys[key_idx], filled_ids[key_idx], min_docs
            )
    return lines.without(drop_mask & np.asarray(line_doc_ids.is_valid()))


def _group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels)
    unique_labels, group_starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, group_starts[1:]))


def _dedup_with_shuffle(
    docs: DataFrame, index: LineIndex, min_docs: int, task_lines: int
) -> DataFrame:
    """Deduplicate lines by cogrouping lookups with their shards, salting to handle hot keys.

    Each shard is replicated in proportion to its expected lookups. Its stored counts cover
    repeated lines; all other lines are distributed evenly across shards.
    """
    hashes = materialize(_explode_line_hashes(docs, index.min_chars))
    n_probes = col("n_probes") + hashes.count() // index.n_shards
    n_salts = ceil(n_probes / task_lines).alias("n_lanes")
    salt_counts = materialize(index.shards.select("shard", n_salts))
    salted_shards = _replicate_shards_by_salt(index.shards, n_salts)
    probes = (
        hashes.withColumn("shard", pmod("high", index.n_shards))
        .join(salt_counts, "shard")
        .withColumn("lane", pmod(xxhash64("doc_id"), "n_lanes"))
    )

    def find_lines_to_drop(probe_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
        shard = _Shard(shard_rows.to_pylist()[0])
        drop_mask = shard.drops(
            _stack_hash_keys(probe_rows), probe_rows["doc_id"].to_numpy(), min_docs
        )
        return probe_rows.select(["doc_id", "low"]).filter(drop_mask)

    fingerprints_col = unique_column_name(docs, "fingerprints")
    lines_to_drop = (
        probes.groupBy("shard", "lane")
        .cogroup(salted_shards.groupBy("shard", "lane"))
        .applyInArrow(find_lines_to_drop, "doc_id long, low long")
        .groupBy("doc_id")
        .agg(collect_set("low").alias(fingerprints_col))
    )
    dedup = partial(_drop_lines_by_fingerprint, index.min_chars)
    dedup = make_batched_udf(docs.sparkSession, dedup, _RESULT_SCHEMA, _BATCH_BYTES)
    return with_struct_fields(
        docs.join(lines_to_drop, "doc_id", "left"),
        dedup(whole_text(), fingerprints_col),
    ).drop(fingerprints_col)


def _replicate_shards_by_salt(shards: DataFrame, n_salts: Column) -> DataFrame:
    """Replicate each shard per salt (``lane``), in two stages so no task creates every replica."""
    fan_out = ceil(sqrt(n_salts))
    first_salt = col("first_lane")
    return (
        shards.withColumn("first_lane", explode(sequence(lit(0), n_salts - 1, fan_out)))
        .repartition("shard", first_salt)
        .withColumn(
            "lane",
            explode(sequence(first_salt, least(first_salt + fan_out, n_salts) - 1)),
        )
    )


def _drop_lines_by_fingerprint(
    min_chars: int, texts: pa.Array, fingerprints: pa.ListArray
) -> pa.StructArray:
    lines = _LineBatch(texts, min_chars)
    text_indices = arrays.parent_indices(lines.key_bounds)
    return lines.without(
        arrays.is_in_row_list(lines.keys[:, 1], text_indices, fingerprints)
    )
