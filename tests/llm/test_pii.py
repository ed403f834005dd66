"""Personal data. Every address, number and credential here is made up for the tests."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import values
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df
from yieldline.llm import boosting
from yieldline.llm.pii import fit_span_model, redact_personal_data
from yieldline.llm.pii_candidates import RULE_BASED_DETECTORS
from yieldline.llm.pii_examples import generate_synthetic_examples

REDACTIONS = {
    "😀 Write to a.b@mail.example.com, now": "😀 Write to [EMAIL], now",
    "+1 (202) 555-0143 or 192.0.2.7": "[PHONE] or [IP]",
    "+1 192.0.2.77 overlaps": "[PHONE] overlaps",
    "4111 1111 1111 1111": "[CARD]",
    "Our telephone is (202) 555-0143.": "Our telephone is [LOCAL_PHONE].",
    "Paid by Amex 378282246310005 today": "Paid by Amex [CARD_NUMBER] today",
    "Her SSN is 219-09-9999.": "Her SSN is [NATIONAL_ID].",
    "Pay GB82 WEST 1234 5698 7654 32 soon": "Pay [IBAN] soon",
    "He was born 12.04.1961 there": "He was born [BIRTH_DATE] there",
    "from 2001:db8::8a2e:370:7334 at 12:30:45": "from [IPV6] at 12:30:45",
    "auth_token = '9f8e7d6c5b4a39281706f5e4d3c2b1a0'": "auth_token = '[SECRET]'",
    "my password: Tr0ub4dor3": "my password: [PASSWORD]",
    "ask jo [at] example [dot] org": "ask [SPELLED_EMAIL]",
}
NEGATIVE_EXAMPLES = [
    "Your order 202-555-0143 shipped on 2021-03-04.",
    "See commit 9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c from 1990-2005.",
    "Version 300.1.2.3 has 1 234 567 users; mode: relaxed",
]
# This is a dummy token, not a real credential.
LETTER_TOKEN = "qZxKvTmWbRnYcLpHdGsJfAeU"
LETTER_TOKEN_TEXTS = [f"Step 1 sends Bearer {LETTER_TOKEN}", f"Bearer {LETTER_TOKEN}"]
ADVERSARIAL_TEXTS = [
    *(
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0001.2.3.4",
        "\x01 1.2.3.4 \x02",
    ),
    *("1 " * 20_000, "1" * 3_000, "a@b" + ".c" * 20_000, "+1" + " " * 20_000),
    "10.0.0.1 x " * 1_000,
]
FUZZ_FRAGMENTS = [
    "4111111111111111",
    "255.",
    "1.",
    "256",
    "+1",
    "555-0143",
    "@",
    "a.b",
    *"12 -.(é",
]
FUZZED_TEXTS = [
    "".join(Random(seed).choices(FUZZ_FRAGMENTS, k=40)) for seed in range(200)
]


@pytest.fixture(scope="module")
def redacted(spark):
    docs_df = create_documents_df(
        spark,
        [
            *REDACTIONS,
            *NEGATIVE_EXAMPLES,
            *LETTER_TOKEN_TEXTS,
            *ADVERSARIAL_TEXTS,
            *FUZZED_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    )
    conflicting_columns = dict.fromkeys(
        ("spans", "candidates", "whole_text"), lit("mine")
    )
    return redact_personal_data(
        docs_df.withColumns(conflicting_columns),
        fit_span_model(generate_synthetic_examples(spark)),
    )


@pytest.fixture(scope="module")
def rows(redacted):
    return {row["text"]: row for row in collect_sorted_by_id(redacted)}


def test_rule_based_spans_match_reference_regexes(rows):
    kinds = {detector.kind for detector in RULE_BASED_DETECTORS}
    for text, row in rows.items():
        detected = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] in kinds
        ]
        assert sorted(detected) == sorted(brute_force.find_rule_based_spans(text)), text


def test_redacts_unseen_sentences_without_false_positives(rows):
    expected = REDACTIONS | {
        text: text or "" for text in NEGATIVE_EXAMPLES + EDGE_CASE_TEXTS
    }
    assert {text: rows[text]["redacted_text"] for text in expected} == expected
    assert {(row["candidates"], row["whole_text"]) for row in rows.values()} == {
        ("mine", "mine")
    }


def test_redacts_alphabetic_secret_with_or_without_digits_in_text(rows):
    for text in LETTER_TOKEN_TEXTS:
        assert rows[text]["redacted_text"] == text.replace(LETTER_TOKEN, "[SECRET]")


def test_query_plan_has_no_python_udf_or_shuffle(redacted, capsys):
    redacted.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(0).integers(10, size=(600, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = boosting.fit_trees(features[:500], labels[:500], n_trees=8, depth=3)
    margins = boosting.predict(trees, features[500:])
    assert ((margins > 0) == labels[500:]).all()
    holdout_df = create_documents_df(spark, [""] * 100, x=features[500:].tolist())
    scored_df = holdout_df.select(
        expr(boosting.trees_to_sql(trees, "x")).alias("margin")
    )
    assert values(scored_df, "margin") == pytest.approx(margins)


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.logistic(size=len(margins)) < 0.5 * margins - 1
    assert boosting.fit_platt_scaling(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.05
    )
