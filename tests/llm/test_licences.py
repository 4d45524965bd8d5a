"""Test the licence classifier on wording that is not in its training data."""

import re
import textwrap
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    create_documents_df,
    random_text,
    stored_rows,
)
from windtally.llm.jobs import licence_notices
from windtally.llm.licence_texts import NAMES, NOTICES
from windtally.llm.licences import (
    CLASSES,
    FAMILIES,
    scan_licences,
    train_licence_classifier,
)

# Synthetic data; none of these sentences appears in the training examples.
UNSEEN_NOTICES = [
    (
        "mit",
        "Copyright 2031 Example Ltd. This plugin is made available under the MIT license.",
    ),
    ("apache", "You may use this toolkit according to the APACHE LICENSE 2.0"),
    (
        "gpl",
        "Our game is covered by the GNU General Public License (version 2 or later).",
    ),
    ("lgpl", "The codec is offered under the GNU Lesser General Public License."),
    ("agpl", "The server is subject to the GNU Affero General Public License."),
    ("bsd", "Distributed under a BSD 3-Clause license since 2030."),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("cc-by", "Photo by A. Example, shared under CC BY 4.0"),
    ("cc-by-sa", "Content of this wiki: CC BY-SA 3.0"),
    (
        "cc-by-nc",
        "These slides carry a Creative Commons Attribution-NonCommercial licence.",
    ),
    ("public-domain", "The data is dedicated to the public domain (CC0)."),
    ("proprietary", "(c) 2031 Example Media - all rights reserved"),
    (
        "mit",
        f"{random_text(1, 300)} Released under the MIT License. {random_text(2, 300)}",
    ),
    ("unknown", "This work is licensed under the Frobnitz Community License."),
    ("unknown", "Licensed under the Example Research Licence, third edition."),
    ("none", "Sie kam mit dem Zug."),
    ("none", "The public was released from the hall after the general spoke."),
    ("none", "Apache scouts knew the terms of the trade."),
    ("none", "My fishing license expires in May."),
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_licence_classifier(create_documents_df(spark, []))


def test_classifies_unseen_wording(spark, classifier):
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(UNSEEN_NOTICES)]
    )
    actual = scan_licences(docs, classifier).orderBy("doc_id").collect()
    assert [row.licence for row in actual] == [licence for licence, _ in UNSEEN_NOTICES]


def test_prediction_without_matching_template_is_unknown(spark, classifier):
    docs = create_documents_df(
        spark, [(1, "Permission is hereby granted, free of charge, to any person")]
    )
    (row,) = scan_licences(docs, classifier).collect()
    assert (row.predicted, row.confirmed, row.licence) == ("mit", False, "unknown")
    assert row.probability >= classifier.threshold and row.similarity < 0.8


def test_finds_all_notices_regardless_of_position(spark, classifier):
    text = (
        f"All rights reserved\n{random_text(3, 50_000, 10)}\nLicense: GPL-3.0".replace(
            "\n", ".\n"
        )
    )
    actual = scan_licences(
        create_documents_df(spark, [(1, text)]), classifier
    ).collect()
    assert [(row.paragraph, row.licence) for row in actual] == [
        (0, "proprietary"),
        (5001, "gpl"),
    ]


def test_parses_wrapped_notice_as_one_paragraph(spark, classifier):
    docs = create_documents_df(
        spark, [(1, "Intro\n\nLicensed under the GNU Lesser\nGeneral Public License.")]
    )
    (row,) = scan_licences(docs, classifier).collect()
    assert (row.paragraph, row.licence) == (1, "lgpl")


def test_confirms_source_file_headers_at_any_line_width(spark, classifier):
    families = ("mit", "bsd", "apache", "gpl", "lgpl", "agpl")
    layouts = ((40, "# "), (60, " * "), (72, ""))
    headers = [
        (
            family,
            textwrap.indent(textwrap.fill(f"{NOTICES[family][0]}.", width), prefix),
        )
        for family in families
        for width, prefix in layouts
    ]
    docs = create_documents_df(
        spark, [(n, f"Example\n\n{text}") for n, (_, text) in enumerate(headers)]
    )
    actual = scan_licences(docs, classifier).orderBy("doc_id").collect()
    assert [row.licence for row in actual] == [family for family, _ in headers]


def test_dual_licence_returns_both_families(spark, classifier):
    texts = [
        "Licensed under the Apache License, Version 2.0 or the MIT License, at your option.",
        "Released under the Mozilla Public License and the GNU Lesser General Public License.",
    ]
    actual = scan_licences(
        create_documents_df(spark, list(enumerate(texts))), classifier
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (0, "apache"),
        (0, "mit"),
        (1, "lgpl"),
        (1, "mpl"),
    ]


def test_probability_and_template_similarity_match_reference(spark, classifier):
    def extract_ngrams(text: str) -> set[str]:
        words = re.findall(r"[^\W_]+", text.lower())
        return {*words, *map(" ".join, pairwise(words))}

    weights = {
        ngram: row for bucket in classifier.weights for ngram, row in bucket.items()
    }
    notices = [text for licence, text in UNSEEN_NOTICES if licence != "none"]
    for row in scan_licences(
        create_documents_df(spark, list(enumerate(notices))), classifier
    ).collect():
        notice_ngrams = extract_ngrams(notices[row.doc_id])
        logits = np.sum(
            [classifier.intercepts, *map(weights.get, notice_ngrams & set(weights))],
            axis=0,
        )
        exp_logits = dict(zip(CLASSES, np.exp(logits / classifier.temperature)))
        family = max(FAMILIES, key=exp_logits.get)
        templates = list(
            map(extract_ngrams, (*NAMES.get(family, ()), *NOTICES.get(family, ())))
        )
        assert row.predicted == family
        assert row.probability == pytest.approx(
            exp_logits[family] / sum(exp_logits.values())
        )
        assert row.similarity == max(
            len(template & notice_ngrams) / len(template) for template in templates
        )


def test_edge_case_rows_have_no_notice(spark, classifier):
    actual = scan_licences(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True), classifier
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row.licence for row in actual} == {"none"}
    assert scan_licences(create_documents_df(spark, []), classifier).count() == 0


def test_job_matches_keyword_search_on_sample(spark, sample):
    licence_by_keyword = {
        "MIT L": "mit",
        "Apache": "apache",
        "GNU": "gpl",
        "BY-NC": "cc-by-nc",
    }
    licence_by_keyword["rights reserved"] = "proprietary"
    result_df = licence_notices(spark, sample)
    assert_native_plan(result_df)
    expected = set()
    for doc_id, text in stored_rows(sample):
        licences = [
            licence
            for keyword, licence in licence_by_keyword.items()
            if keyword in text
        ]
        expected |= {(doc_id, licence) for licence in licences or ["none"]}
    assert {(row.doc_id, row.licence) for row in result_df.collect()} == expected
