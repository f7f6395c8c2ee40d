"""Tests for license detection by canonical digest. Copyright holders and years are fictitious."""

import hashlib
import re
import textwrap
from pathlib import Path

from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
    sample_data_dir,
    load_sample_texts,
)
from tidemark.llm import license_scan, queries
from tidemark.llm.license_catalog import ALL_RIGHTS_RESERVED, TEXTS, read_license_folder
from tidemark.llm.license_scan import scan_licenses

MIT, BSD = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
NOTICES = {
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}


def test_matches_reformatted_licenses_but_not_modified_terms(spark):
    commented = textwrap.indent(textwrap.fill(MIT, 50), " * ").replace("\n", "\r\n")
    bulleted = re.sub(r"(?m)^\d\.", "-", BSD).replace("HOLDER OR", "OWNER OR")
    cases = [
        (MIT, "MIT"),
        (
            f"The MIT Licence (MIT)\n\nCopyright (c) 2031 Nobody Ltd\n{MIT.upper()}",
            "MIT",
        ),
        (f"/*\n * © 1999 Someone\n{commented}\n */", "MIT"),
        (
            MIT.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace('"', "”"),
            "MIT",
        ),
        (f"Copyright 2020 Nobody\nAll rights reserved.\n{bulleted}", "BSD-3-Clause"),
        (MIT.replace("without restriction", "with restriction"), None),
        (MIT + "It must not be used for evil.", None),
        *((text, None) for text in (None, "", "...", "Copyright 2020 Nobody")),
    ]
    texts = dict(enumerate(text for text, _ in cases))
    actual = collect_by_id(scan_licenses(add_edge_cases(make_documents(spark, texts))))
    assert [actual[n]["license"] for n in texts] == [name for _, name in cases]
    assert [actual[n]["licenses"] for n in texts] == [
        [name] if name else [] for _, name in cases
    ]


def test_matches_long_licenses_unless_modified_or_truncated(spark):
    license_dir = Path(license_scan.__file__).with_name("licenses")
    with_appendix = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only"]
    without_appendix = [
        "CC-BY-4.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "LGPL-3.0-only",
        "MPL-2.0",
    ]
    cases = []
    for name in with_appendix + without_appendix:
        text = (license_dir / f"{name}.txt").read_text("utf-8")
        commented = textwrap.indent(
            f"Copyright 2031 Nobody Ltd\n\n{text.upper()}", "# "
        )
        cases += [(text, name), (commented.replace("\n", "\r\n"), name)]
        # The modified and truncated licenses are synthetic test data.
        cases += [(text.replace(" not ", " ", 1), None), (text[: len(text) // 2], None)]
        if name in with_appendix:
            terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
            cases += [(terms, name), (terms + end_marker, name)]
    texts = dict(enumerate(text for text, _ in cases))
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert [actual[n]["license"] for n in texts] == [name for _, name in cases]


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    texts = {
        1: f"{generate_text('long', 200_000)}\n# SPDX-License-Identifier: MPL-2.0\nAll rights reserved",
        2: "Intro\n\nThis file is distributed under\nthe terms of the GPLv2.\n\nMore",
        3: "It is not released under the MIT License.",
    }
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert [(actual[n]["license"], actual[n]["licenses"]) for n in texts] == [
        (None, [ALL_RIGHTS_RESERVED, "MPL-2.0"]),
        (None, ["GPL-2.0-only"]),
        (None, []),
    ]


def test_detects_standard_headers_in_source_comments(spark):
    headers = {
        "Apache-2.0": """
            # Copyright 2031 Nobody Ltd
            #
            # Licensed under the Apache License, Version 2.0 (the "License");
            # you may not use this file except in compliance with the License.
            # You may obtain a copy of the License at
            #
            #     http://www.apache.org/licenses/LICENSE-2.0
        """,
        "LGPL-2.1-or-later": """
            /* Copyright (C) 1999 Someone
             * This library is free software; you can redistribute it and/or
             * modify it under the terms of the GNU Lesser General Public
             * License as published by the Free Software Foundation; either
             * version 2.1 of the License, or (at your option) any later version.
             */
        """,
        "MPL-2.0": """
            // This Source Code Form is subject to the terms of the Mozilla Public
            // License, v. 2.0. If a copy of the MPL was not distributed with this
            // file, You can obtain one at http://mozilla.org/MPL/2.0/.
        """,
    }
    texts = dict(
        enumerate(f"{header}\n{generate_text(1, 20)}" for header in headers.values())
    )
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert [actual[n]["licenses"] for n in texts] == [[name] for name in headers]


def test_file_catalog_above_broadcast_threshold(spark, tmp_path, monkeypatch):
    license_texts = {
        "Own-1.0": "Do as\nyou like.",
        "Twin": "do as you like",
        "Blank": "-",
    }
    for name, text in license_texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_DIGESTS", 0)
    docs = make_documents(spark, {1: "DO AS YOU LIKE!", 2: ""})
    actual = collect_by_id(
        scan_licenses(docs, read_license_folder(spark, str(tmp_path)))
    )
    assert [actual[n]["license"] for n in (1, 2)] == ["Own-1.0", None]
    assert actual[1]["canonical_sha256"] == hashlib.sha256(b"doasyoulike").hexdigest()


def test_empty_input(spark):
    assert scan_licenses(make_documents(spark, {})).count() == 0


def test_document_licenses_on_sample_data(spark):
    actual = collect_by_id(queries.document_licenses(spark, sample_data_dir("sf0.01")))
    assert {n: row["licenses"] for n, row in actual.items()} == {
        n: sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
        for n, text in load_sample_texts("sf0.01").items()
    }
