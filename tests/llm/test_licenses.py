"""Tests that license matching tolerates formatting changes but rejects wording changes."""

import textwrap
from importlib.resources import files

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tickerloom.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_texts
from tickerloom.llm.licenses import scan_licenses


def get_full_license_text(license_id: str) -> str:
    return max(
        (
            text
            for name, _, text in iter_license_texts()
            if name == license_id and text.startswith("\n" * 4)
        ),
        key=len,
    )


def run_license_scan(spark, texts: list, catalogue_df=None) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(
            scan_licenses(
                documents(spark, dict(enumerate(texts))), catalogue_df
            ).collect()
        )
    ]


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders are fictional.
    mit = get_full_license_text("MIT")
    bsd = get_full_license_text("BSD-3-Clause")
    commented_mit = (
        textwrap.indent(textwrap.fill(mit, 33), " * ")
        .replace("sublicense", "sub-licence")
        .upper()
    )
    bsd_variant = (
        bsd.replace("\n1.", "\n(a)")
        .replace("\n2.", "\n*")
        .replace("HOLDER", "OWNER")
        .replace(" and ", " & ")
    )
    expected = {
        f"The MIT License\r\n\r\nCopyright (c) 2020 A. Nobody\r\n{mit}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"/* © 2019-2021 Nobody Ltd.\n{commented_mit}\n */": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"Copyright 1999 Nobody. All rights reserved.{bsd_variant}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        bsd.replace("are permitted", "are not permitted"): ([], "none", False),
        "Copyright 2020 Nobody. All Rights Reserved": (
            [ALL_RIGHTS_RESERVED],
            "proprietary",
            True,
        ),
        "It was never released under the MIT License.": ([], "none", False),
        f"{generate_text(1, 50)}\nLicenced under the Apache Licence, v2.0\nThe end": (
            ["Apache-2.0"],
            "permissive",
            False,
        ),
        f"{generate_text(3, 50)}\n\n{get_full_license_text('MPL-2.0')}\n\n{generate_text(4, 9)}": (
            ["MPL-2.0"],
            "copyleft",
            False,
        ),
        "# SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
            False,
        ),
    }

    assert run_license_scan(spark, list(expected)) == list(expected.values())


def test_each_known_text_matches_only_its_own_license(spark):
    known_licenses = list(iter_license_texts())

    assert run_license_scan(spark, [text for *_, text in known_licenses]) == [
        ([name], category, True) for name, category, _ in known_licenses
    ]


def test_long_licenses_match_on_full_text(spark):
    categories = dict.fromkeys(
        ["Apache-2.0", "CC0-1.0", "Unlicense", "CC-BY-3.0"], "permissive"
    )
    categories |= dict.fromkeys(
        ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"], "copyleft"
    )
    categories |= dict.fromkeys(["CC-BY-SA-3.0", "CC-BY-SA-4.0"], "copyleft")
    texts = [
        (files("tickerloom.llm") / "full_licenses" / f"{name}.txt").read_text("utf-8")
        for name in categories
    ]
    without_appendix = texts[0].split("APPENDIX")[0].upper()
    altered = texts[2].replace("Anyone", "Nobody")

    results = run_license_scan(spark, [*texts, without_appendix, altered])

    full_matches = [([name], category, True) for name, category in categories.items()]
    assert results == [*full_matches, full_matches[0], ([], "none", False)]


def test_supports_large_custom_catalogue(spark, as_if_large):
    entries = [
        ("Mine", "restricted", "Ask me first."),
        ("Mine", "restricted", "ASK ME FIRST"),
        ("Blank", None, "..."),
    ]
    catalogue_df = spark.createDataFrame(
        [*entries, (None, None, None)], "license string, category string, text string"
    )

    results = run_license_scan(
        spark,
        ["ask me, first"] * 50 + ["", "Released under the MIT License."],
        catalogue_df,
    )

    assert results == [(["Mine"], "restricted", True)] * 50 + [([], "none", False)] * 2


def test_handles_edge_cases(spark):
    assert sorted(scan_licenses(make_edge_case_documents(spark)).collect()) == [
        (n, [], "none", False) for n in sorted(EDGE_CASE_TEXTS)
    ]
    assert run_license_scan(spark, []) == []
