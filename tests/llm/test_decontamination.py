"""Tests for Wu-Manber contamination search against a brute-force reference."""

from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    select_fields,
    generate_prose,
)
from yieldline.llm.decontamination import flag_contamination


def create_benchmark_df(spark, items):
    ids, texts = zip(*items)
    return create_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_hits_match_brute_force(spark, block_bytes):
    def generate_noise(count):
        return " ".join(rng.choices(["a", "B", "ç"], k=count))

    rng, question = Random(0), generate_prose(30, 1)
    items = [
        (10, question),
        (9, question),
        (9, generate_prose(13, 2)),
        (None, generate_prose(14, 3)),
        (3, None),
    ]
    items += [
        (4, "?!"),
        (5, "echo"),
        *((20 + size, generate_noise(size)) for size in (4, 5, 7, 12, 40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_noise(3000),
        question.upper().replace(" ", " -\n"),
        generate_prose(14, 3),
    ]
    texts += [" ".join(question.split()[:12]), " ".join(question.split()[12:])]
    texts += [
        f"{generate_prose(prefix_length, prefix_length)} {generate_prose(13, 2)}"
        for prefix_length in range(240, 270)
    ]

    docs = create_documents_df(spark, texts)
    flagged = collect_sorted_by_id(
        flag_contamination(
            docs, create_benchmark_df(spark, items), block_bytes=block_bytes
        )
    )
    for text, row in zip(texts, flagged, strict=True):
        expected = brute_force.compute_contamination(text, items)
        assert select_fields(row, expected) == expected


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_prose(13, 1)
    docs = create_documents_df(
        spark,
        [f"{item} {generate_prose(247, 2)}", f"{item} {generate_prose(248, 2)}", ""],
    )
    flagged = collect_sorted_by_id(
        flag_contamination(docs, create_benchmark_df(spark, [(1, item)]))
    )
    assert [row["contaminated"] for row in flagged] == [True, False, False]


def test_empty_benchmark_produces_no_hits(spark):
    empty_benchmark_df = create_benchmark_df(spark, [(1, "two words")]).limit(0)
    (row,) = collect_sorted_by_id(
        flag_contamination(
            create_documents_df(spark, ["two words"]), empty_benchmark_df
        )
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (2, 0, [])
