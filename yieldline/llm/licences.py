"""Detect licence notices with a trained paragraph classifier and confirm them against templates."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from yieldline.llm import arrays
from yieldline.llm.licence_texts import (
    HARD_NEGATIVES,
    GRANT_TEMPLATES,
    LICENCES,
    UNKNOWN_NAMES,
    Licence,
)
from yieldline.llm.linear import SparseRows, fit_logistic, softmax
from yieldline.llm.tasks import make_batched_udf, whole_text
from yieldline.llm.words import ALPHANUMERIC, Words, sequence_hashes

UNKNOWN = "unknown"
PROSE_CHARS = 2_000

# Split on a blank line or a line break after a sentence, so line-wrapped notices stay intact.
_PARAGRAPH_BREAK = r"[.!?][ \t\r]*\n|\n[ \t\r#*/;-]*\n"
_NGRAM_ORDERS = (1, 2, 3)
_PREFILTER_BITS = 16
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "paragraph": pa.int64(),
            "family": pa.string(),
            "probability": pa.float64(),
            "licence": pa.string(),
            "similarity": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)


class _Vocabulary:
    """Word n-gram vocabulary built from phrases. Feature 0 is the bias term and is always set."""

    def __init__(self, phrases: list[str]) -> None:
        words = Words(pa.array(phrases), ALPHANUMERIC)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[words.hashes().astype(np.uint16)] = True
        self._grams = np.unique(
            np.concatenate([ngrams for _, ngrams in self._sieved(words)])
        )
        self.size = len(self._grams) + 1

    def features(self, paragraphs: pa.Array) -> SparseRows:
        """Return binary n-gram features per paragraph, undiluted by out-of-vocabulary words."""
        matches = [np.arange(len(paragraphs)) * self.size]
        for para_idx, ngrams in self._sieved(Words(paragraphs, ALPHANUMERIC)):
            feature_idx = np.searchsorted(self._grams, ngrams, "right")
            matches.append(
                (para_idx * self.size + feature_idx)[
                    self._grams[feature_idx - 1] == ngrams
                ]
            )
        flat_idx = np.sort(np.concatenate(matches))
        para_idx, feature_idx = np.divmod(
            flat_idx[np.diff(flat_idx, prepend=-1) > 0], self.size
        )
        bounds = np.searchsorted(para_idx, np.arange(len(paragraphs) + 1))
        return SparseRows(feature_idx, bounds, np.ones(len(paragraphs)))

    def _sieved(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paragraph indices and hashes of n-grams whose words all pass the hash prefilter."""
        hashes = words.hashes()
        positions = np.flatnonzero(self._sieve[hashes.astype(np.uint16)])
        para_idx = words.text_of(positions)
        for order in _NGRAM_ORDERS:
            ngrams = sequence_hashes(hashes[positions], order)
            first = slice(len(ngrams))
            last = slice(order - 1, None)
            is_contiguous = (positions[last] - positions[first] < order) & (
                para_idx[last] == para_idx[first]
            )
            yield para_idx[first][is_contiguous], ngrams[is_contiguous]


@dataclass(frozen=True)
class LicenceModel:
    """Classifier with calibrated ``weights`` per n-gram and family. Family 0 is ``unknown``."""

    licences: Sequence[Licence]
    families: list[str]
    vocabulary: _Vocabulary
    weights: np.ndarray

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the probability of each licence family for each paragraph."""
        return softmax(self.vocabulary.features(paragraphs).times(self.weights))

    def closest_template(self, paragraph: str, family: str) -> tuple[float, str]:
        """Return the similarity and licence identifier of the family's best-matching template.

        Similarity is the fraction of the template's word bigrams found in the paragraph. Ties go
        to the longest template, since that is the one that specifies a version.
        """
        words = _words(paragraph)
        paragraph_ngrams = _word_bigrams(words) | {(word,) for word in words}
        similarity, _, identifier = max(
            (len(bigrams & paragraph_ngrams) / len(bigrams), len(bigrams), identifier)
            for bigrams, identifier in self._templates[family]
        )
        return similarity, identifier

    @cached_property
    def _templates(self) -> dict[str, list[tuple[set, str]]]:
        templates: dict[str, list] = {family: [] for family in self.families}
        for licence in self.licences:
            for text in licence.names + licence.sentences:
                templates[licence.family].append(
                    (_word_bigrams(_words(text)), licence.identifier)
                )
        return templates


def fit_licence_model(
    docs: DataFrame,
    licences: Sequence[Licence] = LICENCES,
    sample_docs: int = 500,
    examples_per_family: int = 400,
) -> LicenceModel:
    """Train a multinomial logistic regression on the word 1- to 3-grams of licence notices.

    Notices from ``licences`` are augmented and embedded in background prose from the corpus. The
    ``unknown`` class consists of plain prose, hard negatives and grants of unrecognized licences.
    The prose is sampled as ``PROSE_CHARS`` characters from each of at most ``sample_docs``
    documents, and may be empty. A 20% validation split is used to calibrate the temperature and
    the ``unknown`` bias.
    """
    families = [UNKNOWN, *sorted({licence.family for licence in licences})]
    notices: list[list[list[str]]] = [[] for _ in families]
    notices[0] += [[""], list(HARD_NEGATIVES), _format_grant_notices(UNKNOWN_NAMES)]
    for licence in licences:
        groups = _format_grant_notices(licence.names), list(licence.sentences)
        notices[families.index(licence.family)] += filter(None, groups)
    vocabulary = _Vocabulary(
        [text for groups in notices for group in groups for text in group]
    )

    rng = random.Random(0)
    prose = _sample_background_prose(docs, licences, sample_docs)
    labels = np.repeat([0] * 5 + list(range(1, len(families))), examples_per_family)
    sampled_notices = (rng.choice(rng.choice(notices[label])) for label in labels)
    examples = vocabulary.features(
        pa.array([_augment_notice(text, prose, rng) for text in sampled_notices])
    )
    val_mask = np.arange(len(labels)) % 5 == 0
    train_idx = np.flatnonzero(~val_mask)
    val_idx = np.flatnonzero(val_mask)
    targets = np.eye(len(families))[labels[train_idx]]
    weights = fit_logistic(
        examples.take(train_idx), targets, vocabulary.size, softmax, steps=400, rate=0.5
    )
    weights = _calibrate_weights(weights, examples.take(val_idx), labels[val_idx])
    return LicenceModel(licences, families, vocabulary, weights)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect licence notices and add the ``findings``, ``licence_family`` and ``licence`` columns.

    A finding is a ``paragraph`` (zero-indexed) whose most likely ``family`` is a known one with a
    ``probability`` of at least ``min_probability``. It is ``confirmed`` if its ``similarity`` to a
    template of that family is at least ``min_similarity``. The document's licence comes from its
    first confirmed finding, with licence grants taking precedence over proprietary notices.

    If there is no confirmed finding, as with null or empty text, the family is ``unknown`` and the
    licence is null. Rows are scored independently without a shuffle.
    """
    spark = docs.sparkSession
    detect = partial(
        _detect_licences,
        spark.sparkContext.broadcast(model),
        min_probability,
        min_similarity,
    )
    detect_udf = make_batched_udf(
        spark, detect, from_arrow_type(_FINDINGS_TYPE).simpleString()
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    grants = F.filter(confirmed, lambda finding: finding.family != "proprietary")
    primary = get(concat(grants, confirmed), 0)
    return docs.withColumn("findings", detect_udf(whole_text())).withColumns(
        {
            "licence_family": coalesce(primary.family, lit(UNKNOWN)),
            "licence": primary.licence,
        }
    )


def _detect_licences(
    model: Broadcast[LicenceModel],
    min_probability: float,
    min_similarity: float,
    texts: pa.Array,
) -> pa.ListArray:
    paragraph_lists = pc.split_pattern_regex(texts, _PARAGRAPH_BREAK)
    paragraphs = paragraph_lists.flatten()
    bounds = arrays.get_list_offsets(paragraph_lists)
    probs = model.value.probabilities(paragraphs)
    text_indices = arrays.parent_indices(bounds)
    top_labels = probs.argmax(axis=1)
    top_probs = probs.max(axis=1).round(6)
    findings: list[list[tuple]] = [[] for _ in range(len(texts))]
    for para_idx in np.flatnonzero((top_labels > 0) & (top_probs >= min_probability)):
        text_idx = text_indices[para_idx]
        family = model.value.families[top_labels[para_idx]]
        similarity, licence = model.value.closest_template(
            paragraphs[para_idx].as_py(), family
        )
        finding = (
            para_idx - bounds[text_idx],
            family,
            top_probs[para_idx],
            licence,
            similarity,
        )
        findings[text_idx].append((*finding, similarity >= min_similarity))
    return pa.array(findings, _FINDINGS_TYPE)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(ALPHANUMERIC).split()


def _word_bigrams(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(words, words[1:])) or {tuple(words)}


def _format_grant_notices(names: Sequence[str]) -> list[str]:
    return [template.format(name) for template, name in product(GRANT_TEMPLATES, names)]


def _sample_background_prose(
    docs: DataFrame, licences: Sequence[Licence], sample_docs: int
) -> list[str]:
    """Return lines from sampled document excerpts that do not name or quote a known licence."""
    fraction = 2 * sample_docs / max(docs.count(), 1)
    texts = docs.select(whole_text().alias("text"))
    texts = texts.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    start = 1 + pmod(F.hash("draw"), greatest(length("text") - PROSE_CHARS + 1, lit(1)))
    excerpt = substring("text", start, PROSE_CHARS).alias("excerpt")
    sample = (
        texts.filter(col("draw") < fraction).select("draw", excerpt).orderBy("draw")
    )
    licence_phrases = [
        b" ".join(_words(text))
        for licence in licences
        for text in licence.names + licence.sentences
    ]
    prose = [""]
    for row in sample.limit(sample_docs).collect():
        normalized = b" ".join(_words(row.excerpt))
        if not any(phrase in normalized for phrase in licence_phrases):
            prose += row.excerpt.splitlines()
    return prose


def _augment_notice(notice: str, prose: list[str], rng: random.Random) -> str:
    """Randomly add prose around a notice. Long notices also get a random crop and word dropout."""
    words = notice.split()
    if len(words) > 15:
        size = rng.randint(12, len(words))
        start = rng.randint(0, len(words) - size)
        words = [word for word in words[start : start + size] if rng.random() > 0.05]
    prefix, suffix = (rng.choice(prose) if rng.random() < 0.4 else "" for _ in range(2))
    return " ".join([prefix, *words, suffix]) if notice else rng.choice(prose)


def _calibrate_weights(
    weights: np.ndarray, examples: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Scale the weights and shift the ``unknown`` bias to minimize validation loss.

    Targets are smoothed as in Platt scaling, so separable examples do not produce overconfident
    probabilities.
    """
    margins = examples.times(weights)
    n_families = weights.shape[1]
    class_counts = np.bincount(labels)[labels, None]
    targets = (np.eye(n_families)[labels] * class_counts + 1 / n_families) / (
        class_counts + 1
    )

    def cross_entropy(params: tuple[float, float]) -> float:
        scale, shift = params
        probs = softmax(scale * margins + shift * (np.arange(n_families) == 0))
        return -(targets * np.log(probs + 1e-300)).sum()

    scale, shift = min(
        product(np.geomspace(0.25, 4, 13), np.linspace(-3, 3, 13)), key=cross_entropy
    )
    calibrated = scale * weights
    calibrated[0, 0] += shift
    return calibrated
