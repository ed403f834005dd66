"""Find and remove passages that are near-duplicates of a passage in an earlier document.

1. Build compact windows from each text's shingles under several hash functions.
2. Match each window to the first window in the corpus with the same min-hash. A passage shared by
   a million documents thus produces a million matches rather than one per pair.
3. Use an interval join to find segments where enough hashes agree on one source and position.
4. Fetch the source's shingles and verify the Jaccard similarity of the passages.
5. Fall back to exact matching of word runs for segments whose min-hashes all occurred earlier, but
   at scattered positions. They have no source to verify against, yet may contain exact duplicates.
6. Check the uncovered words, which may match a later occurrence of their min-hashes. Unless too few
   nearby shingles occurred earlier, verify them against every distinct segment that could contain
   enough of those shingles, in growing slices, until they are covered or no candidates remain.
   Words that nearby frequent shingles cannot cover are only joined to segments with rare ones.

Spark estimates table size from file size, which is unreliable for arrays that compress well or are
exploded before a join. Joins on such tables use explicit hints so that they are never broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import median_low

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from yieldline.llm import arrays
from yieldline.llm.compact_windows import build_compact_windows, find_overlaps
from yieldline.llm.periodic import ShingleSets
from yieldline.llm.tasks import (
    BATCH_BYTES,
    make_batched_udf,
    select_texts_with_id,
    materialize_rows,
    ship_library,
    slices_by_size,
    unique_column_name,
    whole_text,
    with_struct_fields,
    workspace,
)
from yieldline.llm.words import CASE_FOLDED, SHINGLE_WORDS, Words, shingles
from yieldline.sources.scratch import materialize, scratch_scope

# Source shingles are fetched in blocks, so each block is extracted once for all requesting documents.
_SHINGLES_PER_BLOCK = 128

_DOCS_PER_SLICE = 16
_SLICE_GROWTH = 16

_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": False}

# Bytes of input text per bucket. A task compares one bucket's windows at a time.
_BUCKET_BYTES = 16 << 20

_WINDOW_FIELDS = {
    "doc_id": "i8",
    "key": "i8",
    "pivot": "i4",
    "first": "i4",
    "last": "i4",
}
_PACKED_WINDOW_DTYPE = np.dtype([*_WINDOW_FIELDS.items(), ("recurs", "i4")])

_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(("first_word", "n_words", "source_id", "source_word"), pa.int64())
    | {"similarity": pa.float64()}
)
_LONG_LIST_TYPE = pa.list_(pa.int64())
_SEGMENT_TYPE = pa.struct({"first": pa.int64(), "hashes": _LONG_LIST_TYPE})

# A gap is a range [start, end) of uncovered words. The surrounding shingles begin at `first`, and
# `holders` gives their frequencies. Any source of these words contains a shingle at one of the
# `probes` offsets and, if `rarest` is non-empty, a shingle at one of those offsets too.
_GAP_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "first"), pa.int64())
    | dict.fromkeys(("hashes", "holders", "probes", "rarest"), _LONG_LIST_TYPE)
)


@dataclass(frozen=True)
class PassageRules:
    """Near-duplicate criteria and the number of hash collisions required for a candidate.

    With 2 of 6 hashes, a minimum-length passage at similarity 0.8 is a candidate 99.8% of the time.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    n_hashes: int = 6
    min_collisions: int = 2

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Number of shingles a minimum-length passage must share with its source."""
        width = self.width
        return sum(n / (2 * width - n) < self.threshold for n in range(width + 1))


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return a row for each near-duplicate of a passage in a document with a smaller id.

    The passage spans ``n_words`` from ``first_word``, in the text of ``doc_id`` whose hash is
    ``text_hash``. ``similarity`` is the Jaccard similarity of its shingle set to the passage at
    ``source_word`` of ``source_id``. Passages from different sources may overlap. Words are
    split on ASCII whitespace, with A-Z lower-cased, and indexed from 0.

    Null or too-short texts have no passages. Duplicates within one id are not reported.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    with workspace(spark) as work_dir:
        with scratch_scope(spark):
            candidates = materialize_rows(
                _generate_candidates(_match_windows(texts, rules), rules), work_dir
            )
        with scratch_scope(spark):
            verified = materialize_rows(
                _verify_candidates(texts, candidates, rules),
                work_dir,
                **_NO_DICTIONARY_OPTIONS,
            )
        near_duplicates = verified.select(
            "doc_id", "text_hash", inline("verdict.passages")
        )
        unmatched_runs = verified.select("doc_id", "text_hash", "verdict.leftovers")
        passages = materialize(
            near_duplicates.unionByName(_find_exact_passages(unmatched_runs, rules))
        )
        additional_passages = _search_additional_sources(verified, passages, rules)
        return materialize_rows(
            reduce(DataFrame.unionByName, additional_passages, passages).distinct()
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the ``passages``, ``n_words``, ``n_removed_words`` and ``kept_text`` columns.

    Each passage is removed from its first to its last character; surrounding whitespace is kept.
    """
    hash_col = unique_column_name(docs, "text_hash")
    passages_by_text = passages.groupBy("doc_id", col("text_hash").alias(hash_col)).agg(
        sort_array(collect_list(struct(*_PASSAGE_TYPE.names))).alias("passages")
    )
    result_schema = "n_words long, n_removed_words long, kept_text string"
    remove_udf = make_batched_udf(docs.sparkSession, _cut_passages, result_schema)
    docs = (
        docs.drop("passages")
        .withColumn(hash_col, xxhash64(whole_text()))
        .join(passages_by_text.hint("shuffle_hash"), ["doc_id", hash_col], "left")
        .withColumn("passages", coalesce("passages", array()))
    )
    return with_struct_fields(docs.drop(hash_col), remove_udf(whole_text(), "passages"))


def _struct_array_ddl(*long_fields: str, **typed_fields: str) -> str:
    fields = dict.fromkeys(long_fields, "long") | typed_fields
    return f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>>"


def _arrow_list_ddl(element_type: pa.StructType) -> str:
    return from_arrow_type(pa.list_(element_type)).simpleString()


def _compute_shingles(
    texts: pa.Array, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, CASE_FOLDED)
    return shingles(words.hashes(), words.bounds, rules.shingle_words)


def _match_windows(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Match windows with a recurring min-hash to its first occurrence, at offset ``shift``."""
    spark = texts.sparkSession
    ship_library(spark)
    (n_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    n_buckets = max(
        n_bytes // _BUCKET_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    recurring = materialize(
        texts.mapInArrow(
            partial(_pack_windows, rules, n_buckets), "bucket long, windows binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _filter_recurring_windows,
            ", ".join(f"{name} long" for name in _WINDOW_FIELDS),
        )
    )

    position = struct("doc_id", "pivot")
    sources = materialize(recurring.groupBy("key").agg(F.min(position).alias("source")))
    shift = (col("source.pivot") - col("pivot")).alias("shift")
    matches = recurring.join(sources, "key")
    return matches.select(
        "doc_id", col("source.doc_id").alias("source"), shift, "first", "last"
    )


def _pack_windows(
    rules: PassageRules, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield windows packed by ``bucket``, since a row per window costs more than computing it."""
    for batch in batches:
        for rows in slices_by_size(batch["text"], BATCH_BYTES):
            windows, salt = _build_salted_windows(
                batch["doc_id"][rows], batch["text"][rows], rules
            )
            bucket = (arrays.rehash(windows["key"].view("u8"), salt) % n_buckets).view(
                "i8"
            )
            buckets, sizes = np.unique(bucket, return_counts=True)
            packed = arrays.binaries_of(
                windows.take(np.argsort(bucket)), arrays.sizes_to_offsets(sizes)
            )
            yield pa.record_batch({"bucket": buckets, "windows": packed})


def _build_salted_windows(
    doc_ids: pa.Array, texts: pa.Array, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return windows and salts. Windows sharing a key get the ``recurs`` flag and distinct salts.

    Only salt 0 is needed to detect recurrence across batches, so hot keys spread over buckets.
    """
    hashes, bounds = _compute_shingles(texts, rules)
    windows_by_seed = [
        build_compact_windows(arrays.rehash(hashes, seed), bounds, rules.width)
        for seed in range(rules.n_hashes)
    ]
    text_idx, key, *positions = map(np.concatenate, zip(*windows_by_seed))
    key_order, (_, counts) = np.argsort(key), np.unique(key, return_counts=True)
    windows = np.empty(len(key), _PACKED_WINDOW_DTYPE)
    salt = np.empty(len(key), np.int64)
    for name, values in zip(
        _WINDOW_FIELDS, (doc_ids.to_numpy()[text_idx], key.view(np.int64), *positions)
    ):
        windows[name] = values
    windows["recurs"][key_order] = np.repeat(counts > 1, counts)
    salt[key_order] = arrays.concat_ranges(0, counts)
    return windows, salt


def _filter_recurring_windows(bucket: pa.Table) -> pa.Table:
    windows = np.frombuffer(
        b"".join(bucket["windows"].to_pylist()), _PACKED_WINDOW_DTYPE
    )
    _, key_idx, counts = np.unique(
        windows["key"], return_inverse=True, return_counts=True
    )
    windows = windows[(counts[key_idx] > 1) | (windows["recurs"] > 0)]
    return pa.table({name: windows[name].astype(np.int64) for name in _WINDOW_FIELDS})


def _group_by_text(rows: pa.Array, text: np.ndarray, n_texts: int) -> pa.ListArray:
    bounds = arrays.sizes_to_offsets(np.bincount(text, minlength=n_texts))
    return arrays.lists_of(rows.take(np.argsort(text, kind="stable")), bounds)


def _generate_candidates(matches: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each document's ``candidates`` to verify and ``suspects`` to match exactly.

    A ``preceded`` segment shares enough min-hashes with earlier documents to be a duplicate.
    A ``recurring`` segment has enough min-hashes that occur anywhere else to be a source.
    """
    candidates_ddl = _struct_array_ddl(
        "first", "last", "source_id", "source_first", "source_last"
    )
    spans_ddl = _struct_array_ddl("first", "last")
    result_schema = f"candidates {candidates_ddl}, suspects {spans_ddl}, preceded {spans_ddl}, recurring {spans_ddl}"
    collisions_udf = make_batched_udf(
        matches.sparkSession, partial(_find_collisions, rules), result_schema
    )
    match_list = collect_list(struct("source", "shift", "first", "last")).alias(
        "matches"
    )
    return (
        matches.repartition("doc_id")
        .groupBy("doc_id")
        .agg(match_list)
        .select("doc_id", collisions_udf("matches", "doc_id").alias("leads"))
        .select("doc_id", "leads.*")
        .filter(F.size("recurring") + F.size("suspects") > 0)
    )


def _find_collisions(
    rules: PassageRules, matches: pa.ListArray, doc_ids: pa.Array
) -> pa.StructArray:
    text_idx = arrays.parent_indices(arrays.get_list_offsets(matches))
    source, shift, first, last = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    order = np.lexsort((shift, source, text_idx))
    source, shift, first, last = source[order], shift[order], first[order], last[order]

    # Group matches by alignment diagonal, tolerating a few inserted or deleted words.
    is_boundary = np.ones(len(text_idx) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(text_idx) != 0)
        | (np.diff(source) != 0)
        | (np.diff(shift) > rules.width // 4)
    )
    heads = np.flatnonzero(is_boundary[:-1])
    tails = np.flatnonzero(is_boundary[1:])
    is_cross_doc = source != doc_ids.to_numpy()[text_idx]
    intervals = (
        column[is_cross_doc]
        for column in (np.cumsum(is_boundary[:-1]) - 1, first, last)
    )
    diagonal, start, end = find_overlaps(
        *intervals, rules.min_collisions, bridge=rules.width
    )
    head, tail, end = heads[diagonal], tails[diagonal], end + rules.width - 1
    candidates = arrays.make_struct_array(
        first=start,
        last=end,
        source_id=source[head],
        source_first=np.maximum(start + shift[head], 0),
        source_last=end + shift[tail],
    )

    def find_spans(selection: np.ndarray | slice, depth: int) -> pa.ListArray:
        span_text_idx, start, end = find_overlaps(
            text_idx[selection], first[selection], last[selection], depth
        )
        return _group_by_text(
            arrays.make_struct_array(first=start, last=end), span_text_idx, len(matches)
        )

    return arrays.make_struct_array(
        candidates=_group_by_text(candidates, text_idx[head], len(matches)),
        # These segments have too few new min-hashes for a later duplicate to be matched to them.
        suspects=find_spans(
            is_cross_doc | (shift != 0), rules.n_hashes - rules.min_collisions + 1
        ),
        preceded=find_spans(is_cross_doc, rules.min_collisions),
        recurring=find_spans(slice(None), rules.min_collisions),
    )


def _verify_candidates(
    texts: DataFrame, leads: DataFrame, rules: PassageRules
) -> DataFrame:
    """Verify each text's candidates and return the results in a ``verdict`` struct column."""
    block_ids = sequence(
        *(
            floor(col(name) / _SHINGLES_PER_BLOCK)
            for name in ("source_first", "source_last")
        )
    )
    block_requests = leads.select("doc_id", inline("candidates"))
    block_requests = block_requests.select(
        "doc_id", "source_id", explode(block_ids).alias("block")
    ).distinct()
    block_requests = materialize(block_requests)

    result_schema = (
        f"passages {_arrow_list_ddl(_PASSAGE_TYPE)}, leftovers {_struct_array_ddl('word', 'run')}, "
        f"unsettled {_arrow_list_ddl(_SEGMENT_TYPE)}, held {_arrow_list_ddl(_SEGMENT_TYPE)}"
    )
    verify_udf = make_batched_udf(
        texts.sparkSession, partial(_verify_texts, rules), result_schema
    )
    result = verify_udf(
        "text", "candidates", "suspects", "preceded", "recurring", "blocks"
    )
    return (
        texts.join(leads.hint("shuffle_hash"), "doc_id")
        .join(
            _fetch_source_blocks(texts, block_requests, rules).hint("merge"),
            "doc_id",
            "left",
        )
        .select("doc_id", xxhash64("text").alias("text_hash"), result.alias("verdict"))
    )


def _fetch_source_blocks(
    texts: DataFrame, block_requests: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the ``blocks`` of source shingles requested by each document."""

    def extract_blocks(source_texts: pa.Array, block_ids: pa.Array) -> pa.ListArray:
        hashes, bounds = _compute_shingles(source_texts, rules)
        block = block_ids.flatten().to_numpy()
        text_idx = arrays.parent_indices(arrays.get_list_offsets(block_ids))
        starts = bounds[text_idx] + _SHINGLES_PER_BLOCK * block
        sizes = np.clip(bounds[text_idx + 1] - starts, 0, _SHINGLES_PER_BLOCK)
        packed = arrays.binaries_of(
            hashes[arrays.concat_ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
        )
        return _group_by_text(
            arrays.make_struct_array(block=block, hashes=packed),
            text_idx,
            len(source_texts),
        )

    extract_udf = make_batched_udf(
        texts.sparkSession, extract_blocks, _struct_array_ddl("block", hashes="binary")
    )
    requests_by_source = block_requests.groupBy("source_id").agg(
        collect_set("block").alias("numbers")
    )
    blocks = (
        texts.toDF("source_id", "text")
        .join(requests_by_source.hint("shuffle_hash"), "source_id")
        .select("source_id", extract_udf("text", "numbers").alias("blocks"))
        .select("source_id", inline("blocks"))
    )
    block_list = collect_list(struct("source_id", "block", "hashes")).alias("blocks")
    fetched_blocks = block_requests.join(blocks.hint("merge"), ["source_id", "block"])
    return fetched_blocks.repartition("doc_id").groupBy("doc_id").agg(block_list)


def _iter_tuple_lists(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each list of structs as a list of tuples, treating null lists as empty."""
    rows = list(zip(*(field.to_pylist() for field in lists.flatten().flatten())))
    bounds = arrays.sizes_to_offsets(lists.value_lengths().fill_null(0)).tolist()
    return (rows[start:end] for start, end in zip(bounds, bounds[1:]))


def _spans_to_mask(spans: list[tuple], size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within the inclusive ``spans``."""
    mask = np.zeros(size, bool)
    for first, last in spans:
        mask[first : last + 1] = True
    return mask


def _sliding_sums(mask: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = arrays.sizes_to_offsets(mask)
    return prefix_sums[width:] - prefix_sums[:-width]


def _merge_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans at the sorted ``starts`` into half-open intervals."""
    if not len(starts):
        return []
    groups = np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1)
    return [(int(group[0]), int(group[-1]) + width) for group in groups]


def _verify_texts(
    rules: PassageRules, texts: pa.Array, *leads: pa.ListArray
) -> pa.StructArray:
    """Return each text's verified ``passages`` and the inputs for later stages.

    ``unsettled`` segments contain uncovered words that may still be duplicates. ``held`` segments
    are potential sources; they exclude exact copies, which are represented by their own source.
    """
    hashes, bounds = _compute_shingles(texts, rules)
    multipliers = arrays.rehash(np.arange(rules.width, dtype=np.uint64), 0) | np.uint64(
        1
    )
    passages = []
    run_starts = []
    run_hashes = []
    unresolved_segments = []
    source_segments = []

    def extract_segments(doc_hashes: np.ndarray, mask: np.ndarray) -> list[tuple]:
        merged_spans = _merge_spans(np.flatnonzero(mask), rules.width)
        return [
            (start, doc_hashes[start:end].view(np.int64)) for start, end in merged_spans
        ]

    hashes_by_text = np.split(hashes, bounds[1:-1])
    for doc_hashes, candidates, *span_lists, blocks in zip(
        hashes_by_text, *map(_iter_tuple_lists, leads)
    ):
        block_lookup = {
            (source, block): packed for source, block, packed in sorted(blocks)
        }
        n_runs = max(len(doc_hashes) - rules.width + 1, 0)
        unmatched, preceded, recurring = (
            _spans_to_mask(spans, n_runs) for spans in span_lists
        )
        is_exact_copy = np.zeros(n_runs, bool)
        uncovered = np.ones(n_runs + rules.min_words - 1, bool)
        passages.append([])
        for first, last, source, source_first, source_last in candidates:
            block_ids = range(
                source_first // _SHINGLES_PER_BLOCK,
                source_last // _SHINGLES_PER_BLOCK + 1,
            )
            source_hashes = np.frombuffer(
                b"".join(block_lookup[source, n] for n in block_ids), np.uint64
            )
            source_hashes = source_hashes[source_first % _SHINGLES_PER_BLOCK :][
                : source_last - source_first + 1
            ]
            for start, size, offset, similarity in _find_similar_spans(
                doc_hashes[first : last + 1], source_hashes, rules
            ):
                word = first + start
                n_words = size + rules.shingle_words - 1
                passages[-1].append(
                    (word, n_words, source, source_first + offset, similarity)
                )
                span_hashes = doc_hashes[word : word + size]
                run_slice = slice(word, word + size - rules.width + 1)
                is_exact_copy[run_slice] |= np.array_equal(
                    span_hashes, source_hashes[offset : offset + size]
                ) or np.isin(
                    np.correlate(span_hashes, multipliers),
                    np.correlate(source_hashes, multipliers),
                )
                uncovered[word : word + n_words] = False
        unmatched &= ~is_exact_copy
        run_starts.append(np.flatnonzero(unmatched))
        run_hashes.append(
            np.correlate(doc_hashes, multipliers)[unmatched]
            if unmatched.any()
            else doc_hashes[:0]
        )
        unresolved_segments.append(
            extract_segments(
                doc_hashes, preceded & (_sliding_sums(uncovered, rules.min_words) > 0)
            )
        )
        source_segments.append(extract_segments(doc_hashes, recurring & ~is_exact_copy))
    unmatched_runs = arrays.make_struct_array(
        word=np.concatenate(run_starts), run=np.concatenate(run_hashes).view("i8")
    )
    return arrays.make_struct_array(
        passages=pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        leftovers=arrays.lists_of(
            unmatched_runs, arrays.sizes_to_offsets(list(map(len, run_starts)))
        ),
        unsettled=pa.array(unresolved_segments, pa.list_(_SEGMENT_TYPE)),
        held=pa.array(source_segments, pa.list_(_SEGMENT_TYPE)),
    )


def _find_similar_spans(
    mine: np.ndarray, theirs: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (start, size, start in ``theirs``, similarity) for each verified span of ``mine``.

    A span merges minimum-length passages with enough overlap and is trimmed to shared shingles.
    If it fails verification, fall back to its contiguous runs and then to the individual passages.
    """
    width = rules.width
    if min(len(mine), len(theirs)) < width:
        return
    if np.array_equal(mine, theirs):
        yield 0, len(mine), 0, 1.0
        return
    order = np.argsort(theirs, kind="stable")
    source_positions = order[
        np.minimum(np.searchsorted(theirs[order], mine), len(theirs) - 1)
    ]
    is_shared = theirs[source_positions] == mine
    counts = _sliding_sums(is_shared, width)
    candidates = np.flatnonzero(counts / (2 * width - counts) >= rules.threshold)

    def score_span(shingle_set: set[int], start: int, end: int) -> tuple[float, int]:
        start = max(min(start, len(theirs) - width), 0)
        source_set = set(theirs[start : max(end, start + width)].tolist())
        return len(shingle_set & source_set) / len(shingle_set | source_set), start

    def verify_span(start: int, end: int) -> list[tuple[int, int, int, float]]:
        matched = start + np.flatnonzero(is_shared[start:end])
        start, end = int(matched[0]), int(matched[-1]) + 1
        if end - start < width:
            return []
        # A shingle may occur more than once in the source, so also try the median shift at each end.
        shifts = (source_positions[matched] - matched).tolist()
        median_span = start + median_low(shifts[:5]), end + median_low(shifts[-5:])
        bounding_span = (
            int(source_positions[matched].min()),
            int(source_positions[matched].max()) + 1,
        )
        shingle_set = set(mine[start:end].tolist())
        similarity, source_start = max(
            score_span(shingle_set, *span) for span in {median_span, bounding_span}
        )
        return (
            [(start, end - start, source_start, similarity)]
            if similarity >= rules.threshold
            else []
        )

    for start, end in _merge_spans(candidates, width):
        if full_match := verify_span(start, end):
            yield from full_match
            continue
        for first, last in zip(*arrays.find_true_runs(is_shared[start:end])):
            yield from verify_span(start + first, start + last)
        inexact_starts = candidates[
            (candidates >= start) & (candidates < end) & (counts[candidates] < width)
        ]
        matches = [
            match for pos in inexact_starts for match in verify_span(pos, pos + width)
        ]
        covered_end = -1
        for match, next_match in zip(matches, [*matches[1:], None]):
            if next_match is None or next_match[0] > covered_end:
                covered_end = match[0] + width
                yield match


def _find_exact_passages(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return minimum-length passages covering the ``leftovers`` runs found in an earlier text.

    Each document is joined to the runs that first occur in it, so its other runs are duplicates.
    Only the few needed to cover them are joined to their source, keeping hot runs out of earlier joins.
    """
    texts = texts.filter(F.size("leftovers") > 0)
    first_occurrence = F.min(struct("doc_id", "word")).alias("source")
    sources = materialize(
        texts.select("doc_id", inline("leftovers")).groupBy("run").agg(first_occurrence)
    )
    first_seen_runs = sources.groupBy("source.doc_id").agg(
        collect_list("run").alias("held_first")
    )
    cover_repeats = partial(_cover_repeats, rules.min_words)
    cover_repeats = make_batched_udf(
        texts.sparkSession, cover_repeats, _struct_array_ddl("word", "run")
    )
    return (
        texts.join(first_seen_runs.hint("merge"), "doc_id", "left")
        .select(
            "doc_id",
            "text_hash",
            cover_repeats("leftovers", "held_first").alias("covering"),
        )
        .select("doc_id", "text_hash", inline("covering"))
        .join(sources.hint("merge"), "run")
        .select(
            "doc_id",
            "text_hash",
            col("word").alias("first_word"),
            lit(rules.min_words).alias("n_words"),
            col("source.doc_id").alias("source_id"),
            col("source.word").alias("source_word"),
            lit(1.0).alias("similarity"),
        )
    )


def _cover_repeats(
    run_words: int, leftovers: pa.ListArray, held_first: pa.ListArray
) -> pa.Array:
    text_idx = arrays.parent_indices(arrays.get_list_offsets(leftovers))
    runs = leftovers.flatten()
    duplicates = np.flatnonzero(
        ~arrays.is_in_row_list(runs.field("run").to_numpy(), text_idx, held_first)
    )
    run_starts = runs.field("word").to_numpy()[duplicates]
    is_boundary = np.ones(len(duplicates) + 1, bool)
    is_boundary[1:-1] = (np.diff(text_idx[duplicates]) != 0) | (
        np.diff(run_starts) != 1
    )
    selected = duplicates[
        is_boundary[:-1] | is_boundary[1:] | (run_starts % run_words == 0)
    ]
    return _group_by_text(runs.take(selected), text_idx[selected], len(leftovers))


def _search_additional_sources(
    verified: DataFrame, passages: DataFrame, rules: PassageRules
) -> Iterator[DataFrame]:
    """Iteratively yield matches for words in unresolved segments not covered by ``passages``."""
    source_segments = verified.select("doc_id", inline("verdict.held"))
    occurrences = source_segments.select("doc_id", explode("hashes").alias("shingle"))
    shared_shingles = materialize(
        occurrences.groupBy("shingle")
        .agg(F.min("doc_id"), F.max("doc_id"), count("*"))
        .toDF("shingle", "earliest", "latest", "n_holders")
        .filter(col("earliest") < col("latest"))
        .drop("latest")
    )
    gaps = _narrow_gaps(
        _add_doc_frequencies(verified, shared_shingles, rules), passages, rules
    )
    if gaps.isEmpty():
        return

    # Deduplicate identical segments, keeping the first occurrence.
    sources = materialize(
        source_segments.withColumn("stretch", xxhash64("hashes"))
        .groupBy("stretch")
        .agg(F.min(struct("doc_id", "first", "hashes")).alias("source"))
        .select("stretch", "source.*")
        .toDF("stretch", "source_id", "source_first", "theirs")
    )
    max_frequency = _max_doc_frequency("probes")
    n_slices = 1
    while not gaps.isEmpty():
        passages = _find_gap_passages(
            gaps, _join_gaps_to_sources(gaps, sources, n_slices), sources, rules
        )
        yield passages
        gaps = _narrow_gaps(
            gaps.filter(max_frequency > n_slices * _DOCS_PER_SLICE), passages, rules
        )
        n_slices *= _SLICE_GROWTH


def _add_doc_frequencies(
    verified: DataFrame, shared_shingles: DataFrame, rules: PassageRules
) -> DataFrame:
    """Convert unresolved segments to gaps with per-shingle frequencies in ``holders``.

    The frequency is 0 for shingles that occur in no earlier document.
    """
    key_cols = ["doc_id", "text_hash", "first"]
    segments = verified.select("doc_id", "text_hash", inline("verdict.unsettled"))
    sparse_frequencies = materialize(
        segments.select(*key_cols, posexplode("hashes").alias("at", "shingle"))
        .join(shared_shingles.hint("merge"), "shingle")
        .filter(col("earliest") < col("doc_id"))
        .repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(collect_list(struct("at", "n_holders")).alias("known"))
        .filter(F.size("known") >= rules.min_shared)
    )

    def to_dense(entries: pa.ListArray, sizes: pa.Array) -> pa.ListArray:
        positions, counts = (field.to_numpy() for field in entries.flatten().flatten())
        bounds = arrays.sizes_to_offsets(sizes)
        frequencies = np.zeros(bounds[-1], np.int64)
        frequencies[
            bounds[arrays.parent_indices(arrays.get_list_offsets(entries))] + positions
        ] = counts
        return arrays.lists_of(frequencies, bounds)

    first, size = col("first"), F.size("hashes")
    frequencies = make_batched_udf(verified.sparkSession, to_dense, "array<long>")(
        "known", size
    )
    end = first + size + rules.shingle_words - 1
    gaps = segments.join(sparse_frequencies.hint("merge"), key_cols)
    return gaps.withColumns({"holders": frequencies, "start": first, "end": end})


def _narrow_gaps(
    gaps: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Subtract ``passages`` from the gaps, keeping only ranges that a source could still cover."""
    key_cols = ["doc_id", "text_hash"]
    covered_spans = passages.groupBy(*key_cols).agg(
        collect_list(struct("first_word", "n_words")).alias("cuts")
    )
    narrow_udf = make_batched_udf(
        gaps.sparkSession,
        partial(_find_remaining_gaps, rules),
        _arrow_list_ddl(_GAP_TYPE),
    )
    narrowed = narrow_udf("hashes", "holders", "cuts", "start", "end", "first").alias(
        "gaps"
    )
    gaps = gaps.join(covered_spans.hint("merge"), key_cols, "left")
    gaps = gaps.select(*key_cols, narrowed).select(*key_cols, inline("gaps"))
    return materialize(
        gaps.withColumn("gap", xxhash64(*key_cols, "start", "end", "first"))
    )


def _each(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(lists.flatten().to_numpy(), arrays.get_list_offsets(lists)[1:-1])


def _find_remaining_gaps(
    rules: PassageRules,
    hashes: pa.Array,
    holders: pa.Array,
    cuts: pa.Array,
    *positions: pa.Array,
) -> pa.ListArray:
    gaps = []
    rows = zip(
        _each(hashes),
        _each(holders),
        _iter_tuple_lists(cuts),
        *(column.to_pylist() for column in positions),
    )
    for gap_hashes, frequencies, passages, start, end, first in rows:
        uncovered = _spans_to_mask(
            [(start - first, end - first - 1)],
            len(gap_hashes) + rules.shingle_words - 1,
        )
        for word, n_words in passages:
            uncovered[max(word - first, 0) : max(word + n_words - first, 0)] = False
        gaps.append([])
        for word, stop, context, probes in _iter_candidate_gaps(
            frequencies, uncovered, rules
        ):
            word_range = word - context.start, stop - context.start
            rare_probes = _select_rare_probes(
                gap_hashes[context], frequencies[context], probes, *word_range, rules
            )
            if rare_probes != []:
                location = first + word, first + stop, first + context.start
                gaps[-1].append(
                    (
                        *location,
                        gap_hashes[context],
                        frequencies[context],
                        probes,
                        rare_probes or [],
                    )
                )
    return pa.array(gaps, pa.list_(_GAP_TYPE))


def _select_rare_probes(
    gap_hashes: np.ndarray,
    holders: np.ndarray,
    probes: np.ndarray,
    word: int,
    stop: int,
    rules: PassageRules,
) -> list[int] | None:
    """Return positions of rare shingles such that every source of ``[word, stop)`` contains one.

    Return an empty list if no source is possible, or None if ``probes`` are already rare enough.
    """
    probe_sets = []
    if shingle_sets := _build_shingle_sets(gap_hashes, word, stop, rules):
        probe_sets.append(shingle_sets.rarest(holders, rules.threshold))
    if all(
        holders[positions].max(initial=0) > _DOCS_PER_SLICE
        for positions in (probes, *probe_sets)
    ):
        required = _find_required_shingles(
            gap_hashes, holders, partial(_can_cover_range, rules, word, stop)
        )
        if shingle_sets or holders[required].sum() < holders[probes].sum() / 2:
            probe_sets.append(required)
    return min(probe_sets, key=lambda positions: holders[positions].sum(), default=None)


def _can_cover_range(
    rules: PassageRules, word: int, stop: int, is_shared: np.ndarray
) -> bool:
    """Return whether a source with the shared shingles could cover any word in ``[word, stop)``."""
    candidates = np.flatnonzero(
        _sliding_sums(is_shared, rules.width) >= rules.min_shared
    )
    for start, end in _merge_spans(candidates, rules.width):
        first, last = start + np.flatnonzero(is_shared[start:end])[[0, -1]]
        if (
            last - first + 1 >= rules.width
            and first < stop
            and last + rules.shingle_words > word
        ):
            return True
    return False


def _find_required_shingles(
    gap_hashes: np.ndarray, holders: np.ndarray, can_cover: Callable[[np.ndarray], bool]
) -> list[int]:
    """Return positions of rare shingles without which the other shared ones fail ``can_cover``.

    Shingles are added greedily, most frequent first, as long as the set still fails ``can_cover``.
    Every subset fails too, so any source must contain one of the excluded shingles.
    """
    _, positions, shingle_ids = np.unique(
        gap_hashes, return_index=True, return_inverse=True
    )
    included = np.zeros(len(positions), bool)

    def find_excluded(group: np.ndarray) -> list[int]:
        included[group] = True
        if not can_cover(included[shingle_ids]):
            return []
        included[group], mid = False, len(group) // 2
        return (
            find_excluded(group[:mid]) + find_excluded(group[mid:])
            if mid
            else positions[group].tolist()
        )

    by_frequency = np.argsort(-holders[positions], kind="stable")
    return find_excluded(by_frequency[: np.count_nonzero(holders[positions])])


def _build_shingle_sets(
    gap_hashes: np.ndarray, word: int, stop: int, rules: PassageRules
) -> ShingleSets | None:
    """For periodic text, build the shingle sets of passages overlapping words ``[word, stop)``."""
    return ShingleSets.of(
        gap_hashes, word - rules.shingle_words + 1, stop - 1, rules.width
    )


def _iter_candidate_gaps(
    holders: np.ndarray, uncovered: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, int, slice, np.ndarray]]:
    """Yield uncovered word ranges a passage could cover, with their shingle context and probes.

    A source can miss only a few shingles of a minimum-length passage, so it contains one of the
    rarest. It also contains the passage's first and last shingles. Each of these three probe sets
    therefore finds every source, and the one with the lowest total frequency is used.
    """
    width = rules.width
    overlap = rules.shingle_words - 1
    min_shared = rules.min_shared
    candidates = np.flatnonzero(_sliding_sums(holders > 0, width) >= min_shared)
    for start, end in _merge_spans(candidates, width):
        matched = start + np.flatnonzero(holders[start:end])
        start, end = int(matched[0]), int(matched[-1]) + 1
        if end - start < width:
            continue
        for first, last in zip(
            *arrays.find_true_runs(uncovered[start : end + overlap])
        ):
            for word in range(start + first, start + last, _SHINGLES_PER_BLOCK):
                stop = min(word + _SHINGLES_PER_BLOCK, start + int(last))
                low = max(word - overlap - 2 * width, start)
                high = min(stop + 2 * width, end)
                last_start = min(stop - 1, high - width)
                starts = candidates[
                    (candidates >= max(low, word - overlap - width + 1))
                    & (candidates <= last_start)
                ]
                by_rarity = np.argsort(
                    holders[starts[:, None] + np.arange(width)], kind="stable"
                )
                probe_sets = (
                    np.unique(starts[:, None] + by_rarity[:, : width - min_shared + 1]),
                    np.arange(low, last_start + 1),
                    np.arange(max(word - overlap, low + width - 1), high),
                )
                probes = min(probe_sets, key=lambda positions: holders[positions].sum())
                if holders[probes].any():
                    yield word, stop, slice(low, high), probes[
                        holders[probes] > 0
                    ] - low


def _max_doc_frequency(offsets_col: str) -> Column:
    """Return the highest shingle frequency at the offsets in ``offsets_col``, or null if empty."""
    return array_max(transform(offsets_col, lambda offset: col("holders")[offset]))


def _explode_gap_shingles(gaps: DataFrame, offsets_col: Column | str) -> DataFrame:
    return gaps.select("*", explode(offsets_col).alias("probe")).selectExpr(
        "gap",
        "doc_id",
        "probe",
        "hashes[probe] AS shingle",
        f"ceil(holders[probe] / {_DOCS_PER_SLICE}) AS n_slices",
    )


def _aggregate_probes(gaps: DataFrame) -> DataFrame:
    return (
        _explode_gap_shingles(gaps, "probes")
        .groupBy("gap", "doc_id", "shingle", "n_slices")
        .agg(F.min("probe").alias("first_probe"), F.max("probe").alias("last_probe"))
    )


def _join_gaps_to_sources(
    gaps: DataFrame, sources: DataFrame, n_slices: int
) -> DataFrame:
    """Join each gap to earlier segments in the first ``n_slices`` of its probes' posting lists.

    A pair joins once per shingle in ``met``, however often either side repeats it. Once the slices
    include all postings of a gap's rarest shingles, its probes are looked up only in those segments.
    """
    probe_shingles = _explode_gap_shingles(gaps, concat("probes", "rarest")).select(
        "shingle", "n_slices"
    )
    postings = materialize(
        sources.select(
            "stretch", "source_id", posexplode("theirs").alias("at", "shingle")
        )
        .join(materialize(probe_shingles.distinct()), "shingle")
        .withColumn("slice", pmod("stretch", "n_slices"))
        .filter(col("slice") < n_slices)
        .groupBy("stretch", "source_id", "shingle", "slice")
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    ).hint("merge")
    is_earlier = col("source_id") < col("doc_id")
    use_rare_probes = (
        _max_doc_frequency("rarest") <= n_slices * _DOCS_PER_SLICE
    ).eqNullSafe(True)
    slices = explode(sequence(lit(0), least(lit(n_slices), "n_slices") - 1))
    probes_by_slice = _aggregate_probes(gaps.filter(~use_rare_probes)).withColumn(
        "slice", slices
    )
    probes_by_segment = (
        _explode_gap_shingles(gaps.filter(use_rare_probes), "rarest")
        .withColumn("slice", slices)
        .join(postings, ["shingle", "slice"])
        .filter(is_earlier)
        .select("gap", "stretch")
        .distinct()
        .join(_aggregate_probes(gaps.filter(use_rare_probes)).hint("merge"), "gap")
    )
    return (
        probes_by_slice.join(postings, ["shingle", "slice"])
        .unionByName(probes_by_segment.join(postings, ["shingle", "stretch"]))
        .filter(is_earlier)
        .groupBy("gap", "stretch")
        .agg(
            F.min(col("first_at") - col("last_probe")).alias("least_shift"),
            F.max(col("last_at") - col("first_probe")).alias("most_shift"),
            collect_set("shingle").alias("met"),
        )
    )


def _find_gap_passages(
    gaps: DataFrame, pairs: DataFrame, sources: DataFrame, rules: PassageRules
) -> DataFrame:
    """Verify the candidate pairs and deduplicate passages that cover the same words of a gap."""
    pairs = materialize(pairs)
    sources = sources.join(
        materialize(pairs.select("stretch").distinct()), "stretch", "left_semi"
    )
    padding = rules.width // 4
    offset = greatest(col("least_shift") - padding, lit(0))
    size = col("most_shift") + F.size("hashes") + padding - offset
    source_hashes = F.slice("theirs", (offset + 1).cast("int"), size.cast("int"))
    verify_udf = make_batched_udf(
        gaps.sparkSession, partial(_verify_pairs, rules), _arrow_list_ddl(_PASSAGE_TYPE)
    )
    position_cols = "start", "end", "first", "source_id", col("source_first") + offset
    matches = verify_udf("hashes", source_hashes, "probes", "met", *position_cols)
    start = greatest("start", "first_word")
    end = least("end", col("first_word") + col("n_words"))
    passage = struct("source_id", "source_word", "first_word", "n_words", "similarity")
    key_cols = ["doc_id", "text_hash", "start", "end"]
    return materialize(
        pairs.join(gaps.hint("merge"), "gap")
        .join(sources.hint("merge"), "stretch")
        .select(*key_cols, matches.alias("parts"))
        .select(*key_cols, inline("parts"))
        .withColumns({"start": start, "end": end})
        .filter(col("start") < col("end"))
        .groupBy(*key_cols)
        .agg(F.min(passage).alias("passage"))
        .select("doc_id", "text_hash", "passage.*")
    )


def _verify_pairs(
    rules: PassageRules,
    mine: pa.Array,
    theirs: pa.Array,
    probes: pa.Array,
    met: pa.Array,
    *positions: pa.Array,
) -> pa.ListArray:
    gap_start, gap_end, context_start, *source_cols = (
        column.to_numpy() for column in positions
    )
    passages = [[] for _ in range(len(mine))]
    list_cols = (mine, theirs, probes, met)
    for pair_idx, *word_range in _iter_coverable_ranges(
        mine, theirs, gap_start - context_start, gap_end - context_start, rules
    ):
        gap_hashes, source_hashes, offsets, shared_hashes = (
            lists[pair_idx].values.to_numpy() for lists in list_cols
        )
        shingle_sets = _build_shingle_sets(
            gap_hashes.view(np.uint64), *word_range, rules
        )
        if (
            shingle_sets
            and shingle_sets.best_similarity(source_hashes.view(np.uint64))
            < rules.threshold
        ):
            continue
        first, source, source_first = (
            int(column[pair_idx]) for column in (context_start, *source_cols)
        )
        shifts = _shifts(
            gap_hashes,
            source_hashes,
            offsets[np.isin(gap_hashes[offsets], shared_hashes)],
        )
        matches = _find_covering_spans(
            gap_hashes, source_hashes, shifts, set(range(*word_range)), rules
        )
        for word, n_words, offset, similarity in matches:
            passages[pair_idx].append(
                (first + word, n_words, source, source_first + offset, similarity)
            )
    return pa.array(passages, pa.list_(_PASSAGE_TYPE))


def _shifts(mine: np.ndarray, theirs: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return the sorted shifts that align one of ``probes`` with an equal shingle in ``theirs``."""
    aligned = np.zeros(len(mine) + len(theirs), bool)
    for probe in probes.tolist():
        aligned[len(mine) - probe :][: len(theirs)] |= theirs == mine[probe]
    return np.flatnonzero(aligned) - len(mine)


def _find_covering_spans(
    mine: np.ndarray,
    theirs: np.ndarray,
    shifts: np.ndarray,
    uncovered: set[int],
    rules: PassageRules,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield similar spans that cover some of the ``uncovered`` words, with lengths in words.

    Periodic texts have many alignments, so individual ones are tried only while words are uncovered.
    """
    padding, seen = rules.width // 4, set()
    aligned_ranges = (
        (max(shift - padding, 0), shift + len(mine) + padding)
        for shift in shifts.tolist()
    )
    for low, high in [(0, len(theirs)), *aligned_ranges]:
        if not uncovered:
            return
        if (source_bytes := theirs[low:high].tobytes()) in seen:
            continue
        seen.add(source_bytes)
        for start, size, offset, similarity in _find_similar_spans(
            mine, theirs[low:high], rules
        ):
            words = range(start, start + size + rules.shingle_words - 1)
            if not uncovered.isdisjoint(words):
                uncovered = uncovered.difference(words)
                yield start, len(words), low + offset, similarity


def _iter_coverable_ranges(
    mine: pa.Array,
    theirs: pa.Array,
    start: np.ndarray,
    end: np.ndarray,
    rules: PassageRules,
) -> Iterator[tuple[int, int, int]]:
    """Yield each pair index and word range within ``[start, end)`` with enough shared shingles."""
    width = rules.width
    bounds = arrays.get_list_offsets(mine)
    row_indices = [
        arrays.parent_indices(arrays.get_list_offsets(lists))
        for lists in (mine, theirs)
    ]
    gap_keys, source_keys = (
        pa.array(arrays.rehash(lists.flatten().to_numpy().view(np.uint64), row_idx))
        for lists, row_idx in zip((mine, theirs), row_indices)
    )
    is_shared, pair_idx = (
        pc.is_in(gap_keys, source_keys).to_numpy(zero_copy_only=False),
        row_indices[0],
    )
    candidates = np.flatnonzero(_sliding_sums(is_shared, width) >= rules.min_shared)
    candidates = candidates[pair_idx[candidates] == pair_idx[candidates + width - 1]]
    pair_idx, first, last = find_overlaps(
        pair_idx[candidates], candidates, candidates + width - 1, depth=1
    )
    matched = np.flatnonzero(is_shared)
    first = matched[np.searchsorted(matched, first)] - bounds[pair_idx]
    last = matched[np.searchsorted(matched, last, "right") - 1] - bounds[pair_idx]
    low = np.maximum(first, start[pair_idx])
    high = np.minimum(last + rules.shingle_words, end[pair_idx])
    is_coverable = (low < high) & (last - first + 1 >= width)
    return zip(*(column[is_coverable].tolist() for column in (pair_idx, low, high)))


def _cut_passages(texts: pa.Array, passages: pa.ListArray) -> pa.StructArray:
    words = Words(texts, CASE_FOLDED)
    flat_passages = passages.flatten()
    first = flat_passages.field("first_word").to_numpy()
    size = flat_passages.field("n_words").to_numpy()
    row_idx = arrays.parent_indices(arrays.get_list_offsets(passages))
    text_idx, first, last = find_overlaps(row_idx, first, first + size - 1, depth=1)

    # Word byte offsets include one separator space after each text, which the original texts lack.
    starts = words.starts[words.bounds[text_idx] + first] - text_idx
    sizes = words.ends[words.bounds[text_idx] + last] - text_idx - starts
    text_bytes, bounds = arrays.flatten_bytes(texts)
    retained_ranges = zip(
        [0, *(starts + sizes).tolist()], [*starts.tolist(), len(text_bytes)]
    )
    retained_bytes = np.frombuffer(
        b"".join(text_bytes[start:end] for start, end in retained_ranges), np.uint8
    )
    span_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    retained_bounds = bounds - arrays.sizes_to_offsets(sizes)[span_bounds]
    return arrays.make_struct_array(
        n_words=words.counts,
        n_removed_words=arrays.sums(last - first + 1, span_bounds),
        kept_text=arrays.binaries_of(retained_bytes, retained_bounds).view(pa.string()),
    )
