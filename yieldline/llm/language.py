"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and one logistic classifier over byte n-grams predicts each bit.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): the distance to a codeword is the sum
of the per-bit losses, each weighted by how reliably that bit was predicted for the language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    element_at,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from yieldline.llm import arrays
from yieldline.llm.linear import SparseRows, fit_logistic, sigmoid, softmax
from yieldline.llm.tasks import make_batched_udf, whole_text, with_struct_fields
from yieldline.llm.words import ALPHABETIC

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
EXCERPT_CHARS = (8, 12, 16, 24, 32, 64, 128, 256)

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 18
_POSITIONS_PER_CHUNK = 1 << 15
_RESULT_SCHEMA = "lang_pred string, score double, runner_up string, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: -1/1 ``codewords`` and bit ``reliability`` per language, ``weights`` per bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit margins into language probabilities."""
        losses = sum(
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        # Two codewords differ in about half of their bits, so doubling restores per-bit log-odds.
        return softmax(-2 * losses)


def fit_language_model(
    labelled_docs: DataFrame, sample_docs: int = 4_000
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` of at most ``sample_docs`` rows.

    The sample is balanced across languages and selected by text hash. Each text contributes one
    excerpt per length in ``EXCERPT_CHARS``, which bounds the data collected to the driver and
    trains the model on short texts. A 20% validation split estimates bit reliability. Rows with no
    language or no letters are ignored. If no rows remain, the model only predicts ``und``.
    """
    sample = _sample_excerpts(labelled_docs, sample_docs)
    languages = sorted({row.lang for row in sample}) or [UNDETERMINED]
    codewords = choose_codewords(len(languages))
    labels = np.array([languages.index(row.lang) for row in sample], int)
    val_mask = np.zeros(len(sample), bool)
    for label in range(len(languages)):
        val_mask[np.flatnonzero(labels == label)[4::5]] = True
    labels, val_mask = (
        np.repeat(column, len(EXCERPT_CHARS)) for column in (labels, val_mask)
    )

    windows, bounds = _extract_byte_windows(
        pa.array([e for row in sample for e in row.excerpts], pa.string())
    )
    features = np.column_stack(
        [_hash_ngram_features(windows, order) for order in _NGRAM_ORDERS]
    ).ravel()
    examples = SparseRows(features, len(_NGRAM_ORDERS) * bounds, _length_scale(bounds))
    bits, train_idx, val_idx = codewords[labels] > 0, *map(
        np.flatnonzero, (~val_mask, val_mask)
    )
    weights = fit_logistic(
        examples.take(train_idx),
        bits[train_idx],
        1 << _FEATURE_BITS,
        sigmoid,
        steps=300,
        rate=2.0,
    )

    n_correct = np.ones(codewords.shape)
    np.add.at(
        n_correct,
        labels[val_idx],
        (examples.take(val_idx).times(weights) > 0) == bits[val_idx],
    )
    return LanguageModel(
        languages, codewords, n_correct / n_correct.sum(axis=1, keepdims=True), weights
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.3
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, a ``score`` from 0 to 1 and ``runner_up``.

    A text is ``ambiguous`` if its top two scores differ by less than ``min_score_gap``. Ties are
    broken alphabetically. Null texts and texts with no letters get ``und`` with a score of 0.
    Only the text column is read, and rows are scored independently without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.StructArray:
        probs = broadcast_model.value.decode(
            _compute_margins(texts, broadcast_model.value.weights)
        )
        probs = np.column_stack((probs, np.zeros(len(texts))))
        top_two = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        top_score, runner_up_score = np.take_along_axis(probs, top_two, axis=1).T
        languages = pa.array([*broadcast_model.value.languages, None])
        has_letters = pc.match_substring_regex(texts, r"\pL")
        is_identified = np.asarray(has_letters) & (
            broadcast_model.value.languages != [UNDETERMINED]
        )
        return arrays.make_struct_array(
            lang_pred=pc.if_else(
                is_identified, languages.take(top_two[:, 0]), UNDETERMINED
            ),
            score=(top_score * is_identified).round(6),
            runner_up=pc.if_else(is_identified, languages.take(top_two[:, 1]), None),
            ambiguous=is_identified & (top_score - runner_up_score < min_score_gap),
        )

    return with_struct_fields(
        docs, make_batched_udf(docs.sparkSession, predict, _RESULT_SCHEMA)(whole_text())
    )


def choose_codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, otherwise the best of 200 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, max(2, 1 << (n_languages - 1)))
        return 2 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    codes = (rng.choice([-1.0, 1.0], (n_languages, n_bits)) for _ in range(200))
    return min(codes, key=lambda code: np.triu(code @ code.T + n_bits, 1).max()).astype(
        int
    )


def _sample_excerpts(labelled_docs: DataFrame, sample_docs: int) -> list:
    docs = labelled_docs.select(col("lang").cast("string"), whole_text().alias("text"))
    docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    docs = docs.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    language_stats = docs.groupBy("lang").agg(
        count("*").alias("n"), F.min("draw").alias("lowest")
    )
    languages = language_stats.limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return []

    # Approximate each text's rank within its language, ordered by the hash-based `draw` column.
    names, counts, min_draws = (lit(list(column)) for column in zip(*languages))
    lang_idx = array_position(names, col("lang")).cast("int")
    rank = (col("draw") - element_at(min_draws, lang_idx)) * element_at(
        counts, lang_idx
    )
    excerpts = [
        substring("text", 1 + pmod(F.hash("draw", lit(size)), n_starts), size)
        for size in EXCERPT_CHARS
        for n_starts in [greatest(length("text") - size + 1, lit(1))]
    ]
    return (
        docs.filter(rank < sample_docs / len(languages))
        .select(rank.alias("place"), "lang", array(*excerpts).alias("excerpts"))
        .distinct()
        .orderBy("place", "lang")
        .limit(sample_docs)
        .collect()
    )


def _extract_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract 4-byte windows starting at each byte of a word and at the preceding space."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "  ", " ")
    text_bytes, bounds = arrays.flatten_bytes(padded)
    windows = np.ascontiguousarray(
        arrays.sliding_integers(text_bytes.translate(ALPHABETIC), "<u4")
    )
    is_blank = windows.astype(np.uint16) == int.from_bytes(b"  ", "little")
    return windows[~is_blank], bounds - np.searchsorted(
        np.flatnonzero(is_blank), bounds
    )


def _hash_ngram_features(windows: np.ndarray, order: int) -> np.ndarray:
    ngrams = (windows << np.uint32(32 - 8 * order)) + np.uint32(order)
    ngrams ^= ngrams >> np.uint32(15)
    return (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _FEATURE_BITS)


def _length_scale(bounds: np.ndarray) -> np.ndarray:
    """Return scale factors so that margins grow with sqrt(text length), as the evidence does."""
    return 1 / np.sqrt(len(_NGRAM_ORDERS) * np.maximum(np.diff(bounds), 1))


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    windows, bounds = _extract_byte_windows(texts)
    features = np.stack(
        [_hash_ngram_features(windows, order) for order in _NGRAM_ORDERS]
    )
    ones = np.ones(len(_NGRAM_ORDERS) * _POSITIONS_PER_CHUNK, weights.dtype)
    totals = np.zeros((len(texts), weights.shape[1]))
    for total, start, end in zip(totals, bounds[:-1].tolist(), bounds[1:].tolist()):
        for chunk_start in range(start, end, _POSITIONS_PER_CHUNK):
            chunk = features[
                :, chunk_start : min(chunk_start + _POSITIONS_PER_CHUNK, end)
            ].ravel()
            total += ones[: len(chunk)] @ weights.take(chunk, axis=0)
    return totals * _length_scale(bounds)[:, None]
