"""Test line-level cleaning rules and document-level quality filtering of the cleaned text."""

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    select_fields,
    generate_prose,
)
from yieldline.llm.quality import apply_quality_rules

BODY = generate_prose(80, 1)

BAD_LINES = {
    "a heading without an end": "punctuation",
    "Buy!! Now!! Cheap!!": "punctuation",
    "win$$$ big### money%%%.": "punctuation",
    "Home | Shop | About us.": "navigation",
    "Read more…": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "So so so so so good good good.": "boilerplate",
}


def test_statistics_match_brute_force(spark):
    repetitive_text = "a b c d e f x a b c d e f"
    texts = [
        *EDGE_CASE_TEXTS,
        repetitive_text,
        "a b\nc d e\n \n \na b\nc d e\na b ",
        generate_prose(200_000, 2),
        repetitive_text,
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(apply_quality_rules(create_documents_df(spark, texts))),
        strict=True,
    ):
        expected = brute_force.text_statistics(text)
        assert select_fields(row, expected) == expected
        assert not (row["kept"] and row["base_failed"])


def test_each_rule_removes_matching_line_and_keeps_document(spark):
    texts = [f"{line}\n{BODY}\n\n“Quoted.”" for line in BAD_LINES]
    for rule, row in zip(
        BAD_LINES.values(),
        collect_sorted_by_id(apply_quality_rules(create_documents_df(spark, texts))),
    ):
        assert row["kept"] and row[f"n_{rule}_lines"] == 1
        assert row["clean_text"] == f"{BODY}\n\n“Quoted.”"


def test_quality_filter_at_threshold_boundaries(spark):
    seventy_chars = " ".join(f"word{i:02d}." for i in range(10))
    expected_kept = {
        f"{seventy_chars}\n{'x' * 30}": True,
        f"{seventy_chars}\n{'x' * 31}": False,
        generate_prose(9, 3): False,
        f"a b c d e. {generate_prose(40, 4)} a b c d e.": True,
        f"a b c d e. {generate_prose(39, 4)} a b c d e.": False,
        f"{BODY} and a loose end": True,
    }
    rows = collect_sorted_by_id(
        apply_quality_rules(create_documents_df(spark, list(expected_kept)))
    )
    assert [row["kept"] for row in rows] == list(expected_kept.values())
