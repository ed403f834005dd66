"""Tests for BagMinHash signatures, and for near-duplicate clusters against an all-pairs reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.compare import values
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_words,
    generate_prose,
)
from yieldline.llm import arrays, near_duplicates
from yieldline.llm.bag_minhash import compute_signatures
from yieldline.llm.near_duplicates import near_duplicate_classes


def compute_bag_signatures(bags, size):
    elements = arrays.rehash(
        np.array([element for bag in bags for element in bag], np.uint64), 0
    )
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return compute_signatures(
        elements, weights, arrays.sizes_to_offsets(list(map(len, bags))), size
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 10}),
        ({1: 5, 2: 6}, {1: 6, 2: 5}),
        ({1: 1_000_000, 2: 3}, {1: 600_000, 3: 200_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    similarity = brute_force.weighted_jaccard(Counter(one), Counter(other))
    size = 8_192
    match_rate = np.equal(*compute_bag_signatures([one, other], size)).mean()
    assert (
        abs(match_rate - similarity) < 4 * (similarity * (1 - similarity) / size) ** 0.5
    )


def test_bag_signature_is_minimum_of_element_signatures():
    bag = {element: 1 + element % 9 for element in range(300)}
    bag_signature, *element_signatures = compute_bag_signatures(
        [bag, *({element: weight} for element, weight in bag.items())], 64
    )
    assert (bag_signature == np.min(element_signatures, axis=0)).all()


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SLICE_MEMBERS", 3)
    monkeypatch.setattr(near_duplicates, "_SLICE_GROWTH", 3)
    rng = Random(0)
    base_text = generate_prose(120, 1)
    shared_prefix = generate_prose(60, 2)
    words = generate_words(104, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "echo " * 250,
        "echo " * 100,
        *[generate_prose(30, 4)] * 20,
    ]
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [
        replace_words(base_text, *rng.sample(range(120), rng.randint(2, 4)))
        for _ in range(80)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(rng.randint(3, 30), 100 + seed)}"
        for seed in range(60)
    ]
    texts += [
        replace_words(generate_prose(200, 5), *range(0, 20 * steps, 10))
        for steps in range(8)
    ]
    expected = brute_force.cluster_near_duplicates(dict(enumerate(texts)))
    cluster_sizes = Counter(expected.values())
    expected_rows = [
        (doc_id, cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in expected.items()
    ]

    docs = create_documents_df(
        spark, [*texts, texts[-1], base_text], [*expected, len(texts) - 1, None]
    )
    expected_rows += [expected_rows[-1], (None, None, 1)]
    assert Counter(values(near_duplicate_classes(docs))) == Counter(expected_rows)
