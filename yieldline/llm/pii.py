"""Detect and redact PII with boosted trees over candidate spans, using only SQL expressions.

Well-formed emails, IP addresses, card numbers and international phone numbers are always redacted.
Candidate detectors match many more spans, which the trees score by format and context. The
candidates are then filtered by a calibrated threshold for each PII kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from yieldline.llm import boosting
from yieldline.llm.linear import sigmoid
from yieldline.llm.pii_candidates import (
    RULE_BASED_DETECTORS,
    CANDIDATE_DETECTORS,
    PatternDetector,
    features,
)
from yieldline.llm.spans import (
    locate_matches,
    replace_spans,
    split_at_matches,
    with_running_max_end,
)
from yieldline.llm.tasks import unique_column_name, whole_text


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their Platt scaling parameters, and a probability threshold per PII kind."""

    trees: list
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame,
    sample_candidates: int = 20_000,
    n_trees: int = 40,
    depth: int = 5,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Train a model on rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    Features for at most ``sample_candidates`` candidates are collected to the driver. Three
    quarters are used to train the trees. The rest are held out to calibrate the scores and choose
    the lowest-cost threshold for each kind, weighting a false negative as ``false_negative_cost``
    false positives. Kinds with no holdout candidates are never selected.
    """
    span = col("span")

    def matches_candidate(true_span: Column) -> Column:
        overlap = (true_span["start"] < span["end"]) & (
            span["start"] < true_span["end"]
        )
        return overlap & (true_span["kind"] == span["kind"])

    label = coalesce(exists("spans", matches_candidate), lit(False))
    sample = (
        examples.select(
            "spans",
            explode(_find_candidate_spans(whole_text(), CANDIDATE_DETECTORS)).alias(
                "span"
            ),
        )
        .orderBy(xxhash64("span"))
        .limit(sample_candidates)
        .select(
            span["kind"], concat_ws(" ", features(span).cast("array<string>")), label
        )
        .collect()
    )
    if len(sample) < 4:
        raise ValueError("the examples hold too few candidates to learn from")
    kinds, feature_strings, labels = map(np.array, zip(*sample))
    feature_matrix = np.loadtxt(feature_strings, int)
    is_holdout = np.arange(len(sample)) % 4 == 0
    trees = boosting.fit_trees(
        feature_matrix[~is_holdout], labels[~is_holdout], n_trees, depth
    )

    kinds, labels = kinds[is_holdout], labels[is_holdout]
    margins = boosting.predict(trees, feature_matrix[is_holdout])
    slope, intercept = boosting.fit_platt_scaling(margins, labels)
    threshold_grid = np.arange(1, 20) / 20
    predictions = sigmoid(slope * margins + intercept) >= threshold_grid[:, None]
    errors = (predictions & ~labels) + false_negative_cost * (~predictions & labels)
    costs = {
        str(kind): errors[:, kinds == kind].sum(axis=1) for kind in np.unique(kinds)
    }
    thresholds = {
        kind: float(np.median(threshold_grid[c == c.min()]))
        for kind, c in costs.items()
    }
    return SpanModel(trees, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``probability`` of each PII match.

    Offsets are in code points with an exclusive end, and spans are sorted by start. Rule-based
    spans are always kept, with a probability of 1. A model-selected span is dropped if another span
    contains it; for identical ranges, the higher probability is kept. Null or empty text has no
    spans. Rows are processed independently, without a shuffle.
    """
    text_col = unique_column_name(docs, "whole_text")
    candidates_col = unique_column_name(docs, "candidates")
    log_odds = f"{model.slope!r}D * {boosting.trees_to_sql(model.trees, 'c.x')} + {model.intercept!r}D"
    scored = expr(
        f"transform({candidates_col}, c -> struct(c.span, round(1 / (1 + exp(-({log_odds}))), 4) AS p))"
    )
    thresholds = create_map(
        *(lit(part) for item in model.thresholds.items() for part in item)
    )
    selected = F.filter(
        scored, lambda c: c.p >= try_element_at(thresholds, c.span["kind"])
    )
    detected_spans = concat(
        transform(
            _find_candidate_spans(col(text_col), RULE_BASED_DETECTORS),
            lambda s: _to_sortable_span(s, lit(1.0), False),
        ),
        transform(selected, lambda c: _to_sortable_span(c.span, c.p, True)),
    )

    def drop_contained_spans(spans: Column, max_ends: Column) -> Column:
        retained = F.filter(
            spans, lambda span, i: ~span.optional | (span["end"] > max_ends[i])
        )
        fields = ("kind", "start", "end", "probability")
        return transform(
            retained, lambda span: struct(*(span[f].alias(f) for f in fields))
        )

    featurized_candidates = transform(
        _find_candidate_spans(col(text_col), CANDIDATE_DETECTORS),
        lambda span: struct(span.alias("span"), features(span).alias("x")),
    )
    return (
        docs.withColumn(text_col, whole_text())
        .withColumn(candidates_col, featurized_candidates)
        .withColumn(
            "spans",
            with_running_max_end(sort_array(detected_spans), drop_contained_spans),
        )
        .drop(text_col, candidates_col)
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` and ``redacted_text``, replacing each span with a label such as ``[EMAIL]``."""
    docs_with_spans = find_personal_data(docs, model)
    return docs_with_spans.withColumn(
        "redacted_text", replace_spans(whole_text(), col("spans"))
    )


def _find_candidate_spans(text: Column, detectors: Sequence[PatternDetector]) -> Column:
    """Return the valid spans matched by all detectors.

    Each distinct hint is evaluated once as a prefilter, so most texts skip the full patterns.
    """
    splits_by_hint: dict[str, list[Column]] = {}
    for detector in detectors:
        kind = lit(detector.kind).alias("kind")
        segments = split_at_matches(text, detector.pattern)
        splits_by_hint.setdefault(detector.hint, []).append(
            struct(kind, segments.alias("pieces"))
        )
    prefiltered = (
        when(text.rlike(hint), array(*group)) for hint, group in splits_by_hint.items()
    )
    splits = concat(*(group.otherwise(array()) for group in prefiltered))

    def is_valid(span: Column) -> Column:
        checks = (
            when(span.kind == d.kind, d.valid(span["value"]))
            for d in detectors
            if d.valid
        )
        return coalesce(*checks, lit(True))

    return F.filter(
        flatten(transform(splits, lambda s: locate_matches(s.pieces, s.kind))), is_valid
    )


def _to_sortable_span(span: Column, probability: Column, optional: bool) -> Column:
    """Build a struct that sorts by start, then longest, rule-based and most probable first."""
    return struct(
        span["start"].alias("start"),
        (span["start"] - span["end"]).alias("shortness"),
        lit(optional).alias("optional"),
        (1 - probability).alias("doubt"),
        span["kind"].alias("kind"),
        span["end"].alias("end"),
        probability.alias("probability"),
    )
