"""Tests for the license scanner on phrasings not seen in training. All license notices are synthetic."""

import time

import pytest

from segmill.llm.licenses import UNKNOWN, train_license_classifier
from segmill.llm.queries import license_findings
from segmill.runtime import create_small_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
)

LICENSE_STATEMENTS = {
    "Our toolkit comes to you under the MIT license, so enjoy it.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and\n"
    "associated documentation files (the Software)": "MIT",
    "Widgetry 3 uses the APACHE LICENSE (version 2.0).": "Apache",
    "You may copy this under the GNU General Public License v2 or later.": "GPL",
    "The library falls under the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU Affero General Public License.": "AGPL",
    "The daemon has an AGPL license.": "AGPL",
    "Photos by the club, shared as CC BY-SA 3.0.": "CC-BY-SA",
    "Figures are CC BY 4.0 unless noted.": "CC-BY",
    "Slides: Creative Commons Attribution-NonCommercial.": "CC-BY-NC",
    "Lecture notes, CC BY-NC-ND 4.0": "CC-BY-NC-ND",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2031 Example Widgets Ltd. All Rights Reserved": "proprietary",
    "Data dedicated via CC0 1.0 Universal.": "public-domain",
    "The manual may be shared under the GNU Free Documentation License 1.3.": "GFDL",
    "Our plug-in is made available under the Eclipse Public License v1.0.": "EPL",
    "Headers: Boost Software License (see the accompanying file).": "Boost",
    "The codec has the zlib license.": "Zlib",
    "Module terms: Artistic License 2.0": "Artistic",
    "This file is subject to the Common Development and Distribution License.": "CDDL",
    "Reuse is allowed under EUPL 1.2 or later.": "EUPL",
    "The film takes some artistic license with the facts.": UNKNOWN,
    "The public watched the eclipse from the European Union building.": UNKNOWN,
    "Her fishing license ran out, and the public pier is closed.": UNKNOWN,
    "The Apache helicopter was released for sale to the general public.": UNKNOWN,
    "Licensed under the Widget Community License.": UNKNOWN,
    "Human rights are not reserved for all citizens alone.": UNKNOWN,
}

# Single paragraphs mapped to all their license families. In the last three, one family's name contains another's.
MULTI_LICENSE_STATEMENTS = {
    "Take it under the MIT License or the Apache License, Version 2.0, as you like.": {
        "MIT",
        "Apache",
    },
    "SPDX-License-Identifier: GPL-2.0 OR BSD-3-Clause": {"GPL", "BSD"},
    "All rights reserved. Use of this code is governed by a BSD-style license.": {
        "proprietary",
        "BSD",
    },
    "Code: MPL-2.0; manual: GNU Free Documentation License; art: CC BY-SA 4.0": {
        "MPL",
        "GFDL",
        "CC-BY-SA",
    },
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": {
        "CC-BY-NC-SA"
    },
    "Creative Commons Attribution-ShareAlike (CC BY-SA 4.0)": {"CC-BY-SA"},
    "Released under the GNU Lesser General Public License, version 3.": {"LGPL"},
}

# License phrases that appear in the sample data, mapped to their families.
CORPUS_LICENSE_LINES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General Public": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_license_classifier(
        documents(spark, [(n, f"The {generate_text(n)} of this") for n in range(100)])
    )


def test_query_detects_only_declared_licenses(spark, corpus_dir):
    expected = [
        (
            doc_id,
            next(
                (
                    family
                    for line, family in CORPUS_LICENSE_LINES.items()
                    if line in (text or "")
                ),
                UNKNOWN,
            ),
        )
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert collect_sorted_tuples(
        license_findings(spark, corpus_dir), "doc_id", "license"
    ) == sort_rows(expected)


def test_classifies_unseen_phrasings(spark, classifier):
    rows = [
        (n, f"{generate_text(n)}.\n{statement}\n\n{generate_text(n + 1)}")
        for n, statement in enumerate(LICENSE_STATEMENTS)
    ]
    predicted = [
        row.license
        for row in classifier.scan(documents(spark, rows)).orderBy("doc_id").collect()
    ]
    assert dict(zip(LICENSE_STATEMENTS, predicted, strict=True)) == LICENSE_STATEMENTS


def test_reports_each_license_family_in_paragraph_once(spark, classifier):
    rows = (
        classifier.scan(documents(spark, list(enumerate(MULTI_LICENSE_STATEMENTS))))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(
            zip(
                MULTI_LICENSE_STATEMENTS,
                (set(row.families) for row in rows),
                strict=True,
            )
        )
        == MULTI_LICENSE_STATEMENTS
    )
    assert all(
        [finding.family for finding in row.findings] == row.families for row in rows
    )
    assert rows[2].license == "BSD"


def test_findings_are_per_paragraph_and_confirmed_only_by_template_match(
    spark, classifier
):
    text = "Intro.\nReleased under the MIT License.\nAffero GNU AGPL-like terms?\nAll rights reserved."
    (row,) = classifier.scan(
        documents(spark, [(1, text.replace("GNU ", ""))])
    ).collect()
    assert row.license == "MIT" and row.families == ["MIT", "proprietary"]
    assert [(finding.paragraph, finding.confirmed) for finding in row.findings] == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert all(0 < finding.probability <= 1 for finding in row.findings)


def test_license_grant_overrides_proprietary_and_local_relation_scan_is_fast(
    spark, classifier
):
    text = (
        "Copyright (c) the authors. All rights reserved.\n\n"
        + "Use of this code is under a BSD License.\n" * 2000
    )
    start_time = time.monotonic()
    (row,) = classifier.scan(
        create_small_df(spark, [(1, text)], DOCUMENT_SCHEMA)
    ).collect()
    assert (row.license, row.families) == ("BSD", ["proprietary", "BSD"])
    # Spark evaluates this plan before constant folding; parsing the model for each word would take minutes.
    assert time.monotonic() - start_time < 60


def test_scan_plan_has_no_shuffle_or_python_udf(spark, classifier, medium_dir):
    plan = get_physical_plan(
        classifier.scan(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    )
    assert not any(
        keyword in plan
        for keyword in ("Exchange", "Python", "Arrow", "Pandas", "from_json")
    )
