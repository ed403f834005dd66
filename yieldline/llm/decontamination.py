"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    lit,
    octet_length,
    sort_array,
)

from yieldline.llm import arrays
from yieldline.llm.tasks import make_batched_udf, unique_column_name, whole_text
from yieldline.llm.words import ALPHANUMERIC, Words
from yieldline.llm.wu_manber import PatternTable
from yieldline.sources.scratch import materialize

_MATCH_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag documents by n-gram overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's
    patterns are its n-grams of ``window_words`` words, or the whole item if it is shorter. Adds
    ``n_words``; ``hit_words``, the zero-based positions of the ``n_hit`` words covered by a match;
    ``item_ids``, sorted as strings; and ``contaminated``, which is true if at least one word and
    at least ``min_hit_percent`` percent of the words are matched.

    Documents are never shuffled. The benchmark is broadcast in blocks of ``block_bytes``, plus at
    most one item, and each block takes one pass over the corpus.

    Texts and items without words never match. Items with a null id count towards ``hit_words`` but
    are omitted from ``item_ids``, which is deduplicated. Rows of ``docs`` are scored independently.
    """
    spark = docs.sparkSession
    match_col = unique_column_name(docs, "found")
    dtypes = {"hit_words": "array<long>", "item_ids": "array<string>"}
    docs = docs.withColumns(
        {name: array().cast(dtype) for name, dtype in dtypes.items()}
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        block = spark.sparkContext.broadcast(_BenchmarkBlock(items, window_words))
        search_udf = make_batched_udf(
            spark, partial(_search_texts, block), _MATCH_SCHEMA, 4 << 20
        )
        docs = (
            (materialize(docs) if block_index else docs)
            .withColumn(match_col, search_udf(whole_text()))
            .withColumns(
                {n: sort_array(array_union(n, col(match_col)[n])) for n in dtypes}
            )
            .withColumn("n_words", col(match_col).n_words)
            .drop(match_col)
        )
    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return docs.withColumns({"n_hit": n_hit, "contaminated": contaminated})


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield items in blocks of about ``block_bytes``, or one empty block if there are no items."""
    item_id = col("item_id").cast("string").alias("item_id")
    size = octet_length(concat_ws(" ", item_id, whole_text(), lit(""))).alias("size")
    block, used_bytes = [], 0
    for item in benchmark.select(
        item_id, whole_text().alias("text"), size
    ).toLocalIterator():
        if used_bytes >= block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append(item)
        used_bytes += item.size
    yield block


class _BenchmarkBlock:
    """One pattern table per n-gram length, so short items don't limit the shifts of longer ones."""

    def __init__(self, items: list[Row], window_words: int) -> None:
        self.item_ids = [item.item_id for item in items]
        texts = [
            b" ".join(item.text.encode().translate(ALPHANUMERIC).split())
            for item in items
        ]
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC)
        ngram_sizes = np.minimum(words.counts, window_words)
        self.tables = []
        for size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
            indices = np.flatnonzero(ngram_sizes == size)
            starts = arrays.concat_ranges(
                words.bounds[indices], words.counts[indices] - size + 1
            )
            self.tables.append(PatternTable(words, starts, size))


def _search_texts(block: Broadcast[_BenchmarkBlock], texts: pa.Array) -> pa.StructArray:
    words = Words(texts, ALPHANUMERIC)
    is_hit = np.zeros(len(words), bool)
    matches: list[set[int]] = [set() for _ in range(len(texts))]
    for table in block.value.tables:
        for text_index, start, item_indices in table.search(words):
            is_hit[start : start + table.size] = True
            matches[text_index] |= item_indices
    hits = np.flatnonzero(is_hit)
    relative_positions = hits - words.bounds[words.text_of(hits)]
    item_ids = [
        sorted({block.value.item_ids[i] for i in indices} - {None})
        for indices in matches
    ]
    return arrays.make_struct_array(
        n_words=words.counts,
        hit_words=arrays.lists_of(
            relative_positions, np.searchsorted(hits, words.bounds)
        ),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
    )
