"""Test license detection and inheritance on a synthetic file tree."""

from __future__ import annotations

import pytest

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import scan_licenses

FILE = "doc_id long, path string, text string"
MIT_TERMS = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)
BSD_TERMS = next(
    template.text for template in TEMPLATES if "Neither the name" in template.text
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GNU General Public Licence version 2.0": "GPL-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "LICENSED!! UNDER!! CC!! BY!! 4.0.!!": "CC-BY-4.0",
    "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
    "Copyright (c) 2020 Example Ltd. All rights reserved.": "All-Rights-Reserved",
    "All rights reserved.\nReleased under the MIT License.": "MIT",
    f"/* Copyright 2001 Example\nAll rights reserved.\n\n{BSD_TERMS}".replace(
        "\n", "\n * "
    ): "BSD-3-Clause",
    f"{generate_text(1, 60_000)}\nLicensed under the Apache License, Version 2.0.": "Apache-2.0",
    f"Copyright 2020 {'1.' * 50_000}": None,
    "They lost their driving license under the bridge.": None,
    "Version 2 of the general public poll asked for permission.": None,
    "": None,
    None: None,
}


def test_matches_notices_to_licenses(spark):
    notices = {**{template.text: template.license for template in TEMPLATES}, **NOTICES}
    result = scan_licenses(
        create_df(
            spark, [(n, f"{n}/file.txt", text) for n, text in enumerate(notices)], FILE
        )
    ).collect()
    assert {list(notices)[row.doc_id]: row.license for row in result} == notices
    assert ["All-Rights-Reserved", "MIT"] in [row.all_licenses for row in result]
    assert all(
        row.similarity == pytest.approx(1)
        for row in result
        if row.doc_id < len(TEMPLATES)
    )


def test_inherits_from_nearest_recognised_license_file(shuffling_spark):
    cases = [
        (
            "app/LICENSE",
            f"MIT License\n\n{MIT_TERMS}",
            "MIT",
            "app/LICENSE",
            "license_file",
        ),
        ("app/src/deep/main.py", "code", "MIT", "app/LICENSE", "inherited"),
        ("/app//empty", None, "MIT", "app/LICENSE", "inherited"),
        (
            "app/src/license.py",
            "SPDX-License-Identifier: ISC",
            "ISC",
            "app/src/license.py",
            "header",
        ),
        (
            "app/vendor/COPYING.txt",
            "Licensed under GPL-2.0.",
            "GPL-2.0",
            "app/vendor/COPYING.txt",
            "license_file",
        ),
        (
            "app/vendor/LICENSE-MPL",
            "Licensed under MPL-2.0.",
            "MPL-2.0",
            "app/vendor/LICENSE-MPL",
            "license_file",
        ),
        (
            "app/vendor/lib/LICENSE",
            "see above",
            "GPL-2.0",
            "app/vendor/COPYING.txt",
            "inherited",
        ),
        (
            "app/vendor/lib/a.c",
            "code",
            "GPL-2.0",
            "app/vendor/COPYING.txt",
            "inherited",
        ),
        ("app/vendored/a.c", "code", "MIT", "app/LICENSE", "inherited"),
        ("application/a.c", "code", None, None, "none"),
        ("top.txt", "", None, None, "none"),
        (None, "All rights reserved.", "All-Rights-Reserved", None, "header"),
        (None, "code", None, None, "none"),
    ]
    cases += cases[:2]
    files = with_conflicting_columns(
        create_df(
            shuffling_spark, [(None, path, text) for path, text, *_ in cases], FILE
        )
    )
    result = scan_licenses(files.selectExpr("*", "1 AS license", "2 AS directory"))
    expected = [(path, *license_fields) for path, _, *license_fields in cases]
    assert_same_rows(
        result.select("path", "license", "source_path", "origin"), expected
    )
    expected_unrecognised = [
        (f"app/vendor/lib/{name}", "app/vendor/lib/LICENSE")
        for name in ("LICENSE", "a.c")
    ]
    assert_same_rows(
        result.select("path", "unrecognised_path").filter(
            "unrecognised_path IS NOT NULL"
        ),
        expected_unrecognised,
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, [], FILE)).collect() == []
