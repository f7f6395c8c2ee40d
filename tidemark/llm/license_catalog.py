"""Known licence texts and notices, as tables of `license` (an SPDX identifier) and `text`."""

from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

# Published texts of the short licences. Long licences are stored in the `licenses` folder.
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
TEXTS = {
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
}

# The paragraph of each long licence's standard file header that identifies the licence.
_LICENSE_HEADERS = {
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}
_GNU_HEADER = """
This {thing} is free software: you can redistribute it and/or modify it under the terms of the
GNU {qualifier}General Public License as published by the Free Software Foundation, either
version {number} of the License, or (at your option) any later version.
"""

# The appendix after this marker only explains how to apply the licence and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# One-sentence notices are built from a subject, a verb, a connector and a licence name.
_NOTICE_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("code", "file", "project", "software", "work")),
)
_NOTICE_VERBS = ("available", "distributed", "licensed", "released")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")

# The GNU licences with their versions, and the conditions that Creative Commons licences combine.
_GNU_FAMILIES = {
    "AGPL": ("Affero ", ["3.0"]),
    "GPL": ("", ["2.0", "3.0"]),
    "LGPL": ("Lesser ", ["2.1", "3.0"]),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_aliases() -> dict[str, list[str]]:
    """Map each SPDX identifier to the licence's alternative names."""
    aliases = {spdx_id: [f"{spdx_id} License"] for spdx_id in TEXTS}
    aliases["Apache-2.0"] = ["Apache License 2.0", "Apache License, Version 2.0"]
    aliases["CC0-1.0"] = ["CC0 1.0 Universal"]
    aliases["MPL-2.0"] = [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ]
    for family, (qualifier, versions) in _GNU_FAMILIES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            title = f"GNU {qualifier}General Public License"
            aliases[f"{family}-{version}-only"] = [
                f"{title}, version {short_version}",
                f"{title} v{version}",
                f"{family}-{version}",
                f"{family}v{short_version}",
            ]
    for elements in product(["BY"], ["", "NC"], ["", "ND", "SA"]):
        short_name, long_name = (
            "-".join(filter(None, parts))
            for parts in (elements, map(_CC_ELEMENTS.get, elements))
        )
        aliases[f"CC-{short_name}-4.0"] = [
            f"Creative Commons {long_name} 4.0 International License"
        ]
    return aliases


def _build_headers() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for the standard file headers."""
    headers = [*_LICENSE_HEADERS.items()]
    for family, (qualifier, versions) in _GNU_FAMILIES.items():
        for version, noun in product(versions, ("file", "library", "program")):
            short_version = version.removesuffix(".0")
            text = _GNU_HEADER.format(
                thing=noun, qualifier=qualifier, number=short_version
            )
            headers.append((f"{family}-{version}-or-later", text))
    return headers


def _load_long_texts() -> list[tuple[str, str]]:
    """Load (SPDX identifier, text) pairs for the long licences, with and without the appendix."""
    texts = []
    for file in (resources.files(__package__) / "licenses").iterdir():
        if file.name.endswith(".txt"):
            spdx_id, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
            terms, end_marker, _ = text.partition(_END_OF_TERMS)
            texts += [
                (spdx_id, variant) for variant in {text, terms + end_marker, terms}
            ]
    return texts


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return common licence texts, headers and notices, with short texts titled and untitled."""
    entries = [
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
        *_build_headers(),
        *_load_long_texts(),
    ]
    for spdx_id, text in TEXTS.items():
        titles = ("", f"{spdx_id} License", f"The {spdx_id} License ({spdx_id})")
        entries += [(spdx_id, f"{title}\n{text}") for title in titles]
    for spdx_id, aliases in _build_aliases().items():
        entries.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        notices = product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS, [spdx_id, *aliases]
        )
        entries += [(spdx_id, " ".join(notice)) for notice in notices]
    return spark.createDataFrame(pa.table(list(zip(*entries)), ["license", "text"]))


def read_license_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one licence per file, named after the file minus `.txt`, as in the SPDX licence list."""
    return spark.read.text(path, wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license"),
        col("value").alias("text"),
    )
