"""Tests for licence detection on notices worded differently from the training examples."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
)
from yieldline.llm.licences import fit_licence_model, scan_licences

NOTICES = {
    "The code in this folder is made available under the MIT license.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 (the 'License');": "Apache-2.0",
    "You may share it under the GNU General Public License, version 2.": "GPL-2.0",
    "Covered by the GNU Lesser General Public License v2.1.": "LGPL-2.1",
    "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL-3.0",
    "PHOTO!! LICENSED!! UNDER!! CC!! BY-NC!! 4.0!!": "CC-BY-NC-4.0",
    "Shared under a Creative Commons Attribution-ShareAlike 3.0 licence.": "CC-BY-SA-3.0",
    "Figures are licensed under CC BY 4.0.": "CC-BY-4.0",
    "Copyright 2020 Example Ltd. All rights reserved.": "LicenseRef-Proprietary",
    "All rights reserved.\nReleased under the BSD 3-Clause terms.": "BSD-3-Clause",
}

NEGATIVE_EXAMPLES = [
    "My brother went to MIT.",
    "Ist der Zug mit der Post gekommen?",
    "Licensed under the Imaginary Source Licence 7.",
    "The park is free to the general public under new terms.",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_prose(200, seed) for seed in range(30)] + [
        "Released under the MIT License."
    ] * 30
    return fit_licence_model(create_documents_df(spark, texts + EDGE_CASE_TEXTS))


def test_detects_and_confirms_notices_in_correct_paragraph(spark, model):
    texts = [
        f"{generate_prose(5_000, 50)}\n{notice}\n\n{generate_prose(30, 51)}"
        for notice in NOTICES
    ]
    rows = collect_sorted_by_id(scan_licences(create_documents_df(spark, texts), model))
    assert [row["licence"] for row in rows] == list(NOTICES.values())
    assert {row["findings"][0]["paragraph"] for row in rows} == {1}
    assert all(
        0.5 <= finding["probability"] <= 1
        for row in rows
        for finding in row["findings"]
    )


def test_detects_notice_inside_long_paragraph(spark, model):
    text = f"{generate_prose(3_000, 52)} Released under the MIT License. {generate_prose(3_000, 53)}"
    (row,) = collect_sorted_by_id(
        scan_licences(create_documents_df(spark, [text]), model)
    )
    assert row["licence_family"] == "mit"


def test_texts_without_recognized_licence_are_unknown(spark, model):
    rows = collect_sorted_by_id(
        scan_licences(
            create_documents_df(spark, NEGATIVE_EXAMPLES + EDGE_CASE_TEXTS), model
        )
    )
    assert {(row["licence_family"], row["licence"]) for row in rows} == {
        ("unknown", None)
    }


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    fragment = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy."
    )
    (row,) = collect_sorted_by_id(
        scan_licences(create_documents_df(spark, [fragment]), model)
    )
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("mit", False)]
    assert row["licence"] is None
