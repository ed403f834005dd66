"""Tests for language identification with error-correcting output codes on held-out synthetic text."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted_by_id, create_documents_df, generate_prose
from yieldline.llm.language import (
    LanguageModel,
    choose_codewords,
    fit_language_model,
    identify_language,
)

LANGUAGE_SYLLABLES = {
    "aa": "ka lo mi nu re sa".split(),
    "bb": "sch ung ei ber ö st".split(),
    "cc": "ción ña ue ll os re".split(),
    "dd": "да не ко ст ов ий".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    labels = ["aa"] * 300 + ["bb", "cc", "dd"] * 20
    texts = [
        generate_prose(60, seed, LANGUAGE_SYLLABLES[label])
        for seed, label in enumerate(labels)
    ]
    edge_cases = [(None, "ee"), ("123", "ff"), ("unlabelled", None), (texts[0], "aa")]
    texts, labels = zip(*zip(texts, labels), *edge_cases)
    return fit_language_model(
        create_documents_df(spark, texts, lang=labels), sample_docs=80
    )


def test_identifies_held_out_texts_of_any_length(spark, model):
    cases = [
        (label, size) for label in LANGUAGE_SYLLABLES for size in (3, 5, 40, 30_000)
    ]
    texts = [
        generate_prose(size, 1_000 + size, LANGUAGE_SYLLABLES[label])
        for label, size in cases
    ]
    rows = collect_sorted_by_id(
        identify_language(create_documents_df(spark, texts), model)
    )
    assert model.languages == list(LANGUAGE_SYLLABLES)
    assert [row["lang_pred"] for row in rows] == [label for label, _ in cases]
    assert all(0.7 < row["score"] <= 1 and not row["ambiguous"] for row in rows)


def test_non_alphabetic_text_is_undetermined_and_unseen_language_is_ambiguous(
    spark, model
):
    docs = create_documents_df(spark, [None, "", "1 €", "漢字"])
    *non_alphabetic_rows, unseen_row = collect_sorted_by_id(
        identify_language(docs, model)
    )
    assert {(row["lang_pred"], row["score"]) for row in non_alphabetic_rows} == {
        ("und", 0)
    }
    assert unseen_row["ambiguous"] and {
        unseen_row["lang_pred"],
        unseen_row["runner_up"],
    } < set(LANGUAGE_SYLLABLES)


def test_single_language_model_predicts_its_only_language(spark):
    docs = create_documents_df(spark, ["word"], lang=["aa"])
    (row,) = collect_sorted_by_id(identify_language(docs, fit_language_model(docs)))
    assert (row["lang_pred"], row["score"], row["runner_up"]) == ("aa", 1, None)


@pytest.mark.parametrize("n_languages", [4, 6, 30])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = choose_codewords(n_languages)
    correctable_bits = (
        min((a != b).sum() for a, b in combinations(codewords, 2)) - 1
    ) // 2
    margins = 3.0 * codewords
    margins[:, :correctable_bits] *= -1
    model = LanguageModel([], codewords, np.ones(codewords.shape), np.zeros(0))
    assert correctable_bits and model.decode(margins).argmax(axis=1).tolist() == list(
        range(n_languages)
    )


def test_decoding_weights_bits_by_reliability():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    reliability = np.array([[0.8, 0.1, 0.1]] * 2)
    model = LanguageModel([], codewords, reliability, np.zeros(0))
    assert model.decode(np.array([[2.0, -2.0, -2.0]])).argmax() == 0
