"""Tests for the license classifier, using synthetic notices not seen during training."""

import random

import pytest

from cardmart.llm.license_scan import BLANK_LINE, train_license_model, with_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    runs_python,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

NOTICES = {
    "Widgetry is open source, available under the MIT license (see COPYING).": "MIT",
    "Copyright 2031 Example Org. Licensed under the Apache License, Version 2.0": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "You may copy it under the GNU General Public License, version 3.": "GPL",
    "The parser is offered under the terms of the GNU Lesser General Public License.": "LGPL",
    "OUR SERVER IS RELEASED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "Photo by A. Nobody, shared under CC BY 4.0": "CC-BY",
    "Content is provided under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "These notes are licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "© 2030 Imaginary Press. All Rights Reserved.": "Proprietary",
    "The dataset is released under CC0 1.0 Universal.": "Public-Domain",
}
UNCONFIRMED_NOTICES = [
    "Licensed under the Frobnicator Community License.",
    "Released under the Eclipse Public License.",
    "Pilots must renew their license under the new rules.",
    "A general from MIT spoke in public about the Apache helicopter.",
    "We reserved all the tables, and the rights to the film were sold.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    texts = [
        f"{random_text(rng, 30)}\nThe work of {random_text(rng, 9)} is free"
        for _ in range(500)
    ]
    texts += [*EDGE_CASE_TEXTS, *["Released under the MIT License."] * 50]
    return train_license_model(documents(spark, list(enumerate(texts))))


def scan_texts(spark, model, texts, **options) -> list:
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "licenses", "findings"
    )
    rows_by_id = collect_by_id(with_licenses(docs_df, model, **options))
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_classifies_unseen_notices_by_license_family(spark, model):
    actual = [row.licenses for row in scan_texts(spark, model, NOTICES)]
    assert actual == [[family] for family in NOTICES.values()]


def test_unsupported_licenses_and_hard_negatives_are_not_confirmed(spark, model):
    assert all(
        row.licenses == [] for row in scan_texts(spark, model, UNCONFIRMED_NOTICES)
    )


def test_plain_and_edge_case_texts_have_no_findings(spark, model):
    rng = random.Random(17)
    texts = EDGE_CASE_TEXTS + [
        f"{random_text(rng, 20)} of the free work" for _ in range(200)
    ]
    assert all(
        row.findings == row.licenses == [] for row in scan_texts(spark, model, texts)
    )


def test_scans_every_paragraph_of_long_document(spark, model):
    notices = "All rights reserved.\n" + "Released under the MIT License.\n" * 2
    (row,) = scan_texts(spark, model, ["filler line\n" * 20_000 + notices])
    assert row.licenses == ["MIT", "Proprietary"]
    assert [finding.paragraph for finding in row.findings] == [20_000, 20_001, 20_002]
    assert all(
        finding.probability > 0.9 and finding.similarity == 1
        for finding in row.findings
    )


def test_blank_line_separator_keeps_hard_wrapped_paragraphs_intact(spark, model):
    text = "Intro\n\n# Released under the\n# GNU Lesser\n# General Public License\n"
    (row,) = scan_texts(spark, model, [text], separator=BLANK_LINE)
    assert row.licenses == ["LGPL"]


def test_scans_single_lines_and_wrapped_blocks_by_default(spark, model):
    mit_notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\n'
        "in the Software without restriction."
    )
    bsd_notice = (
        "# Redistribution and use in source and binary forms, with or without\r\n"
        "# modification, are permitted provided that the following conditions are met:"
    )
    texts = [
        mit_notice,
        bsd_notice,
        f"Intro\n\n{mit_notice}\n#\n{bsd_notice}\n \n\nThe logo:\nLicensed under CC BY 4.0.",
    ]
    rows = scan_texts(spark, model, texts)
    assert [row.licenses for row in rows] == [["MIT"], ["BSD"], ["BSD", "CC-BY", "MIT"]]
    confirmed = [
        (finding.paragraph, finding.family)
        for finding in rows[2].findings
        if finding.confirmed
    ]
    assert confirmed == [(2, "MIT"), (6, "BSD"), (11, "CC-BY")]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model):
    scanned_df = with_licenses(spark.range(1).selectExpr("string(id) AS text"), model)
    assert not runs_python(scanned_df) and "Exchange" not in get_physical_plan(
        scanned_df
    )


def test_training_on_empty_corpus_returns_usable_model(spark):
    model = train_license_model(documents(spark, []))
    assert with_licenses(documents(spark, []), model).isEmpty()
    assert scan_texts(spark, model, ["Released under the MIT License."])[
        0
    ].licenses == ["MIT"]
