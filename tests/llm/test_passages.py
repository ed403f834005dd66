"""Test compact windows against a Cartesian tree and passage deduplication on injected repeats."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    replace_words,
    generate_words,
    generate_prose,
)
from yieldline.llm import passages
from yieldline.llm.compact_windows import build_compact_windows, find_overlaps
from yieldline.llm.passages import find_repeated_passages, remove_passages
from yieldline.llm.periodic import ShingleSets
from yieldline.sources.scratch import materialize


def cartesian_tree(hashes, left, right, width):
    """Yield nodes with subtree size >= width and the start range of spans they are the minimum of."""
    if right - left + 1 >= width:
        node = left + int(np.argmin(hashes[left : right + 1]))
        yield from cartesian_tree(hashes, left, node - 1, width)
        yield node, max(left, node - width + 1), min(node, right - width + 1)
        yield from cartesian_tree(hashes, node + 1, right, width)


@pytest.mark.parametrize("width", [1, 2, 7, 46])
def test_compact_windows_match_cartesian_tree_nodes(width):
    hashes = np.random.default_rng(width).integers(1, 2**64, size=900, dtype=np.uint64)
    bounds = np.array([0, 0, 45, 91, 600, 900])
    windows = build_compact_windows(hashes, bounds, width)
    assert list(zip(windows.text, windows.pivot, windows.first, windows.last)) == [
        (text_index, *node)
        for text_index, text_hashes in enumerate(np.split(hashes, bounds[1:-1]))
        for node in cartesian_tree(text_hashes, 0, len(text_hashes) - 1, width)
    ]


def test_repeated_tokens_share_a_window():
    hashes = np.random.default_rng(0).integers(1, 12, size=500, dtype=np.uint64)
    windows = build_compact_windows(hashes, np.array([0, 500]), 9)
    keys_by_start = np.repeat(windows.key, windows.last - windows.first + 1)
    assert keys_by_start.tolist() == [
        hashes[start : start + 9].min() for start in range(492)
    ]
    assert (np.diff(windows.key) != 0).all()


def test_overlaps_require_min_depth_within_a_group():
    intervals = np.array([(0, 0, 5), (0, 5, 9), (0, 8, 20), (1, 0, 30), (2, 0, 30)]).T
    assert list(zip(*find_overlaps(*intervals, depth=2))) == [(0, 5, 5), (0, 8, 9)]
    assert list(zip(*find_overlaps(*intervals, depth=2, bridge=2))) == [(0, 5, 9)]


def embed_in_prose(passage, seed):
    return f"{generate_prose(70, seed)} {passage}\n{generate_prose(70, seed + 1_000)}"


PASSAGE = generate_prose(120, 1)
SCATTERED = generate_words(50, 2)
CASES = {
    "original": embed_in_prose(PASSAGE, 10),
    "copy": embed_in_prose(PASSAGE.upper(), 11),
    "near copy": embed_in_prose(replace_words(PASSAGE, 60), 12),
    "fifty words": embed_in_prose(" ".join(PASSAGE.split()[30:80]), 13),
    "forty-nine words": embed_in_prose(" ".join(PASSAGE.split()[30:79]), 14),
    "heavily edited": embed_in_prose(replace_words(PASSAGE, *range(0, 120, 12)), 15),
    "repeats itself": embed_in_prose(
        f"{generate_prose(64, 3)} {generate_prose(64, 3)}", 16
    ),
    **{
        f"scrap {n}": embed_in_prose(" ".join(SCATTERED[n : n + 9]), 20 + n)
        for n in range(0, 50, 5)
    },
    "of scraps": embed_in_prose(" ".join(SCATTERED), 17),
    "of scraps again": embed_in_prose(" ".join(SCATTERED), 18),
    "chant": embed_in_prose(" ".join(["la"] * 60), 8),
    "longer chant": embed_in_prose(" ".join(["la"] * 90), 9),
    "long": generate_prose(30_000, 4),
    "long again": generate_prose(30_000, 4),
    **{f"odd {i}": text for i, text in enumerate(EDGE_CASE_TEXTS)},
}


@pytest.fixture(scope="module")
def cleaned(spark):
    docs_df = create_documents_df(spark, list(CASES.values()))
    return dict(
        zip(
            CASES,
            collect_sorted_by_id(
                remove_passages(docs_df, find_repeated_passages(docs_df))
            ),
            strict=True,
        )
    )


def test_removes_only_later_duplicate_passages(cleaned):
    removed = {
        name: row["n_removed_words"] for name, row in cleaned.items() if row["passages"]
    }
    assert removed == {
        "copy": 120,
        "near copy": 120,
        "fifty words": 50,
        "of scraps again": 50,
        "longer chant": 90,
        "long again": 30_000,
    }
    assert cleaned["near copy"]["kept_text"] == embed_in_prose("", 12)
    assert all(
        cleaned[name]["kept_text"] == (CASES[name] or "")
        for name in CASES.keys() - removed
    )


def test_passage_reports_source_and_exact_jaccard_similarity(cleaned):
    original, edited = (
        set(brute_force.ngrams(text.split(), 5))
        for text in (PASSAGE, replace_words(PASSAGE, 60))
    )
    (passage,) = cleaned["near copy"]["passages"]
    assert tuple(passage.values()) == (
        70,
        120,
        0,
        70,
        len(original & edited) / len(original | edited),
    )


def run_passage_dedup(spark, texts):
    docs_df = create_documents_df(spark, texts)
    return collect_sorted_by_id(
        remove_passages(docs_df, find_repeated_passages(docs_df))
    )


def make_fragment_texts(words):
    return [
        embed_in_prose(" ".join(words[n : n + 9]), 100 + n)
        for n in range(0, len(words), 5)
    ]


def test_finds_near_duplicate_source_when_all_its_shingles_appear_earlier(spark):
    # The texts and the replaced word are synthetic.
    passage = " ".join(SCATTERED)
    texts = [
        *make_fragment_texts(SCATTERED),
        embed_in_prose(passage, 17),
        embed_in_prose(replace_words(passage, 25), 18),
    ]
    *earlier_rows, duplicate = run_passage_dedup(spark, texts)
    assert not any(row["passages"] for row in earlier_rows)
    assert [tuple(match.values()) for match in duplicate["passages"]] == [
        (70, 50, 10, 70, 41 / 51)
    ]


def test_finds_single_source_among_many_documents_sharing_shingles(spark):
    # The texts and the replaced word are synthetic.
    passage = " ".join(SCATTERED)
    halves = (SCATTERED[:30], SCATTERED[20:])
    texts = [embed_in_prose(" ".join(halves[n % 2]), 100 + n) for n in range(600)]
    rows = run_passage_dedup(
        spark,
        [
            *texts,
            embed_in_prose(passage, 17),
            embed_in_prose(replace_words(passage, 25), 18),
        ],
    )
    matches = [
        (row["doc_id"], p["source_id"], p["n_words"])
        for row in rows
        for p in row["passages"]
    ]
    assert matches == [(601, 600, 50)]


def find_near_duplicate_words(texts):
    """Return (doc_id, word index) for each word in a near-duplicate 50-word window.

    A window qualifies if an earlier document has a window that contains its first and last
    shingles and has a Jaccard similarity of at least 0.8 with it.
    """
    windows_by_shingle = defaultdict(set)
    duplicate_words = set()
    for doc_id, text in enumerate(texts):
        shingles = list(brute_force.ngrams(text.lower().split(), 5))
        windows = [
            frozenset(shingles[start : start + 46])
            for start in range(len(shingles) - 45)
        ]
        for start, current in enumerate(windows):
            candidates = (
                windows_by_shingle[shingles[start]]
                & windows_by_shingle[shingles[start + 45]]
            )
            if any(
                len(current & candidate) / len(current | candidate) >= 0.8
                for candidate in candidates
            ):
                duplicate_words.update(
                    (doc_id, word_index) for word_index in range(start, start + 50)
                )
        for window in windows:
            for shingle in window:
                windows_by_shingle[shingle].add(window)
    return duplicate_words


def generate_repetitive_texts(count, seed):
    """Generate texts from a small phrase pool; every second text is an edit of an earlier one."""
    rng, texts = Random(seed), []
    phrases = [" ".join(generate_words(10, 500 + n)) for n in range(30)]
    for i in range(count):
        if i % 2:
            texts.append(replace_words(rng.choice(texts), *rng.sample(range(120), 3)))
        else:
            texts.append(" ".join(rng.sample(phrases, 12)))
    return texts


def test_dedup_with_frequent_phrases_covers_brute_force_matches(spark):
    texts = generate_repetitive_texts(200, 0)
    removed = {
        (row["doc_id"], word_index)
        for row in run_passage_dedup(spark, texts)
        for match in row["passages"]
        for word_index in range(
            match["first_word"], match["first_word"] + match["n_words"]
        )
    }
    expected = find_near_duplicate_words(texts)
    assert expected and expected <= removed
    assert {doc_id for doc_id, _ in removed} == {doc_id for doc_id, _ in expected}


def test_edited_passages_can_be_sources_of_exact_duplicates(spark):
    # The texts and the replaced words are synthetic.
    texts = []
    for seed in range(300, 308):
        variant = replace_words(generate_prose(200, seed), 90, 110)
        excerpt = embed_in_prose(" ".join(variant.split()[73:128]), seed + 100)
        texts += [generate_prose(200, seed), variant, excerpt, variant]
    rows = run_passage_dedup(spark, texts)
    for variant, excerpt, duplicate in zip(rows[1::4], rows[2::4], rows[3::4]):
        assert excerpt["n_removed_words"] == 55
        for row in (excerpt, duplicate):
            sources = {
                (match["source_id"], match["similarity"]) for match in row["passages"]
            }
            assert (variant["doc_id"], 1.0) in sources


def test_periodic_text_prunes_candidate_pairs_without_broadcast(
    spark, capsys, monkeypatch
):
    def materialize_spy(df):
        materialized_df = materialize(df)
        if {"gap", "similarity"} & set(df.columns):
            df.explain()
            assert "Broadcast" not in capsys.readouterr().out
        if {"gap", "stretch"} <= set(df.columns):
            pair_counts.append(materialized_df.count())
        return materialized_df

    # Synthetic periodic texts. All contain "la", but only the last two share a 50-word passage.
    pair_counts = []
    texts = ["la " * 48 + f"own{n} " * 48 + "la " * 48 for n in range(80)]
    texts += ["la " * 48 + "om " * 60, embed_in_prose("om " * 55, 1)]
    monkeypatch.setattr(passages, "materialize", materialize_spy)
    rows = run_passage_dedup(spark, texts)
    assert [row["n_removed_words"] for row in rows] == [0] * 81 + [55]
    assert sum(pair_counts) < 10


@pytest.mark.parametrize("seed", range(20))
def test_periodic_text_bounds_never_prune_a_valid_source(seed):
    def enumerate_shingle_sets(hashes, first, last):
        starts = range(last + 1)
        ends = range(first + 1, len(hashes) + 1)
        return {
            frozenset(hashes[a:b].tolist()) for a in starts for b in ends if b - a >= 6
        }

    rng = np.random.default_rng(seed)
    base_hashes = rng.integers(1, 9, size=(2, 12), dtype=np.uint64)
    query_hashes, source_hashes = (
        np.repeat(row, rng.integers(1, 6, size=12)) for row in base_hashes
    )
    query_sets = enumerate_shingle_sets(query_hashes, 8, 11)
    source_sets = enumerate_shingle_sets(source_hashes, 0, len(source_hashes))
    max_similarity = max(
        len(a & b) / len(a | b) for a in query_sets for b in source_sets
    )
    sets = ShingleSets.of(query_hashes, 8, 11, width=6)
    assert {
        frozenset(sets.shingles[sets.bits & bits > 0].tolist()) for bits in sets.sets
    } == query_sets
    assert sets.best_similarity(source_hashes) >= max_similarity
    doc_freqs = rng.integers(0, 4, size=9)[query_hashes] + np.isin(
        query_hashes, source_hashes
    )
    assert np.isin(
        query_hashes[sets.rarest(doc_freqs, max_similarity)], source_hashes
    ).any()


def test_words_adjacent_to_common_passage_do_not_cause_join_explosion(
    spark, monkeypatch
):
    def materialize_spy(df):
        materialized_df = materialize(df)
        if {"gap", "stretch"} <= set(df.columns):
            pair_counts.append(materialized_df.count())
        return materialized_df

    # The texts are synthetic. Each prefix appears once before the start of the common passage and
    # once before all of it. That overlap is too short for the prefix to count as a duplicate.
    pair_counts = []
    common_words = generate_words(80, 5)
    texts = [" ".join(common_words)]
    for n in range(100):
        prefix = [f"own{n}x{word_index}" for word_index in range(10)]
        for size in (29, 80):
            filler = [f"filler{n}x{size}x{word_index}" for word_index in range(140)]
            texts.append(
                " ".join([*filler[:70], *prefix, *common_words[:size], *filler[70:]])
            )
    monkeypatch.setattr(passages, "materialize", materialize_spy)
    rows = run_passage_dedup(spark, texts)
    assert [row["n_removed_words"] for row in rows] == [0] + [0, 80] * 100
    assert sum(pair_counts) < 2 * len(texts)


@pytest.mark.parametrize("seed", range(10))
def test_every_gap_source_contains_a_rare_probe_shingle(seed):
    rng = np.random.default_rng(seed)
    rules = passages.PassageRules()
    n_sources = 0
    for _ in range(30):
        query_hashes = rng.integers(1, 400, size=140)
        doc_freqs = rng.choice([0, 3, 1_000], size=400, p=[0.02, 0.1, 0.88])[
            query_hashes
        ]
        gap_start = int(rng.integers(140))
        gap_end = gap_start + int(rng.integers(1, 12))
        rare_probes = passages._select_rare_probes(
            query_hashes,
            doc_freqs,
            np.flatnonzero(doc_freqs),
            gap_start,
            gap_end,
            rules,
        )
        for _ in range(20):
            is_missing = rng.random(140) < np.where(doc_freqs > 3, 0.03, 0.7)
            source_hashes = np.where(is_missing | (doc_freqs == 0), -1, query_hashes)
            spans = passages._find_similar_spans(query_hashes, source_hashes, rules)
            if any(
                start < gap_end and start + size + 4 > gap_start
                for start, size, *_ in spans
            ):
                n_sources += 1
                assert np.isin(query_hashes[rare_probes], source_hashes).any()
    assert n_sources > 100


def test_trailing_gap_of_near_duplicate_is_probed_by_rarest_shingle():
    # After the edit, any passage reaching the remaining words includes the shingle found in 7 texts.
    doc_freqs = [2_000] * 45 + [0] * 5 + [7] + [2_000] * 19
    row = list(range(70)), doc_freqs, [{"first_word": 0, "n_words": 49}], 0, 74, 0
    gaps = passages._find_remaining_gaps(
        passages.PassageRules(), *(pa.array([value]) for value in row)
    )
    ((gap,),) = gaps.to_pylist()
    assert (gap["start"], gap["end"]) == (49, 74)
    assert [gap["holders"][i] for i in gap["rarest"] or gap["probes"]] == [7]
