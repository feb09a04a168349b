"""Tests for license detection. All copyright holders are fictional."""

from __future__ import annotations

import textwrap
from collections import Counter
from importlib import metadata

import pytest

from tests.llm import corpus
from weatherloom.llm import license_texts
from weatherloom.llm.license_scan import fingerprint, scan_licenses
from weatherloom.llm.license_texts import (
    MIT,
    known_digests,
    known_licenses,
    licenses_in_folder,
)

BSD = (
    license_texts.BSD_CONDITIONS
    + license_texts.BSD_NO_ENDORSEMENT
    + license_texts.BSD_DISCLAIMER
)


@pytest.mark.parametrize(
    ("original", "variant"),
    [
        (MIT, MIT.upper()),
        (
            MIT,
            "Copyright (c) 2021 Jo Example\r\n© Example Ltd\r\n\r\n"
            + MIT.replace("\n", "\r\n"),
        ),
        (
            MIT,
            MIT.replace('"', "“")
            .replace("sublicense", "sub-licence")
            .replace(" and ", " & "),
        ),
        *(
            (MIT, textwrap.indent(textwrap.fill(MIT, width), " * "))
            for width in (20, 41, 72)
        ),
        (
            BSD,
            "Copyright 1999 Example\nAll rights reserved.\n"
            + BSD.replace("HOLDER", "OWNER"),
        ),
        (BSD, BSD.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "iii) ")),
    ],
)
def test_equivalent_license_texts_have_same_fingerprint(original, variant):
    assert fingerprint(variant) == fingerprint(original)


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0], ids=["broadcast", "salted"])
def test_detects_licenses_at_document_paragraph_and_line_level(
    spark_without_broadcast, max_broadcast
):
    cases = [
        (1, "MIT Licence\n\nCopyright 2020 Example\n\n" + MIT, [(1, 17, "MIT")]),
        (2, MIT.replace("free of charge", "for a fee"), []),
        (2, MIT + "\nThe software shall not be sold.", []),
        (3, f"code()\n\n{license_texts.MPL_HEADER}\n\nmore()", [(3, 4, "MPL-2.0")]),
        *[
            (
                4,
                "x\nreleased under the MIT licence\nAll rights reserved.",
                [(2, 2, "MIT"), (3, 3, "reserved")],
            )
        ]
        * 2,
        (
            5,
            "text\n" * 30_000 + "Licensed under CC BY-NC 4.0.",
            [(30_001, 30_001, "CC-BY-NC-4.0")],
        ),
        (6, "This is not released under the MIT License.", []),
        (None, "# SPDX-License-Identifier: Apache-2.0", [(1, 1, "Apache-2.0")]),
        (7, "ours", [(1, 1, "One"), (1, 1, "Other")]),
        (8, None, []),
        (9, "", []),
        (
            10,
            textwrap.indent(MIT, "# ", lambda line: True) + "\n\ncode()",
            [(1, 13, "MIT")],
        ),
        (
            11,
            f"one\n\n{MIT}\n\ntwo\n\nMIT License\n\n{MIT}\n\nend",
            [(3, 15, "MIT"), (19, 33, "MIT")],
        ),
        (12, "code()\n\n" + MIT.replace("\n\n", "\n\nNo military use.\n\n", 1), []),
        (13, "code()\n\n" + MIT.replace("free of charge", "fees to charge"), []),
    ]
    session = spark_without_broadcast
    extra_licenses = [
        ("One", "Ours"),
        ("One", "Ours"),
        ("Other", "ours!"),
        ("Blank", "..."),
        ("Null", None),
        (None, "text"),
    ]
    licenses_df = known_licenses(session).union(
        session.createDataFrame(extra_licenses, "license string, text string")
    )
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(session, [case[:2] for case in cases]),
        "matches",
        "found",
    )
    actual = scan_licenses(
        docs,
        licenses_df.replace("LicenseRef-All-Rights-Reserved", "reserved"),
        max_broadcast,
    ).collect()
    assert Counter(
        (row.doc_id, row.text, *map(tuple, row.matches)) for row in actual
    ) == Counter((doc_id, text, *matches) for doc_id, text, matches in cases)
    assert all(
        row.licenses == sorted({match.license for match in row.matches})
        for row in actual
    )
    corpus.assert_conflicting_columns_preserved(actual)


def test_detects_long_license_from_digest_only(spark):
    # This file contains the Apache license, followed by the licenses of PyArrow's bundled dependencies.
    license_file_text = next(
        file for file in metadata.files("pyarrow") if file.name == "LICENSE.txt"
    ).read_text()
    apache_terms = license_file_text.partition("END OF TERMS")[0]
    docs = corpus.make_documents_df(
        spark,
        [
            (1, license_file_text),
            (2, apache_terms.lower()),
            (3, apache_terms.replace("irrevocable", "revocable")),
        ],
    )
    actual = scan_licenses(
        docs, known_licenses(spark).limit(0), digested=known_digests(spark)
    ).collect()
    assert {row.doc_id: row.licenses for row in actual} == {
        1: ["Apache-2.0"],
        2: ["Apache-2.0"],
        3: [],
    }


def test_detects_licenses_loaded_from_folder(spark, tmp_path):
    (tmp_path / "Our Terms-1.0+.txt").write_text("Share freely.\n\nName the source.\n")
    (tmp_path / "notes.md").write_text("Preface")
    docs = corpus.make_documents_df(
        spark, [(1, "Preface\n\nShare freely!\n\nName the\nsource")]
    )
    actual = scan_licenses(docs, licenses_in_folder(spark, str(tmp_path))).first()
    assert list(map(tuple, actual.matches)) == [(3, 6, "Our Terms-1.0+")]


def test_handles_empty_inputs(spark):
    assert (
        scan_licenses(
            corpus.make_documents_df(spark, []), known_licenses(spark)
        ).collect()
        == []
    )
    assert (
        scan_licenses(
            corpus.make_documents_df(spark, [(1, MIT)]), known_licenses(spark).limit(0)
        )
        .first()
        .licenses
        == []
    )
