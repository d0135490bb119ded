"""Tests that license detection ignores formatting but requires matching wording."""

import hashlib
import textwrap

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_clean_text,
)
from topicloom.llm.license_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS
from topicloom.llm.licenses import load_builtin_licenses, read_licenses, scan_licenses


def run_license_scan(spark, rows):
    return scan_licenses(make_documents_df(spark, rows), load_builtin_licenses(spark))


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders and modified licenses are fictitious.
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    as_comment = textwrap.indent(textwrap.fill(mit, 31), " * ").replace("\n", "\r\n")
    spelling_variant = mit.replace("sublicense", "sub-licence").replace(
        "HOLDERS", "OWNERS"
    )
    bulleted = bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "(c)")
    copyright_notice = "Copyright 1999 Example\nAll rights reserved."
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2020 Jo Example\n{mit}",
            "MIT",
            ["MIT"],
        ),
        (f"/*\r\n * © Example Ltd\r\n{as_comment}\r\n */", "MIT", ["MIT"]),
        (
            spelling_variant.upper().replace(" AND ", " & ").replace('"', "”"),
            "MIT",
            ["MIT"],
        ),
        (f"{copyright_notice}\n{bulleted}", "BSD-3-Clause", ["BSD-3-Clause"]),
        (f"{mit}\nIt must not be used on Sundays.", None, []),
        (mit.replace("without restriction", "with restriction"), None, []),
        (
            f"{make_clean_text(1, 20_000)}\nReleased under the MIT Licence.",
            None,
            ["MIT"],
        ),
        (
            "Text\n\nLicensed under the Apache\nLicense, Version 2.0\n\n\nEnd",
            None,
            ["Apache-2.0"],
        ),
        (
            "Licensed under CC BY-NC 4.0\nText\nAll rights reserved",
            None,
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        ("This is not released under the MIT License.", None, []),
    ]
    result_df = run_license_scan(
        spark, [(i, case[0]) for i, case in enumerate(cases)]
    ).drop("digest")
    assert_same_rows(result_df, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_builtin_licenses_have_unique_digests(spark):
    docs = load_builtin_licenses(spark).withColumnRenamed("license", "doc_id")
    result_df = scan_licenses(docs, load_builtin_licenses(spark))
    assert result_df.filter("license is distinct from doc_id").isEmpty()


def test_edge_case_rows_are_returned_without_license(spark):
    rows = make_edge_case_documents()
    assert_same_rows(
        run_license_scan(spark, rows).drop("digest"), [(i, None, []) for i, _ in rows]
    )
    assert run_license_scan(spark, []).isEmpty()


def test_reads_custom_licenses_from_directory(spark, tmp_path):
    texts = {"Own-1": "Do as you\nplease.", "Own-2": "do as you please", "None": "."}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = make_documents_df(spark, [(1, "DO AS YOU PLEASE!"), (2, None)])
    digests = [hashlib.sha256(text).hexdigest() for text in (b"doasyouplease", b"")]
    assert_same_rows(
        scan_licenses(docs, read_licenses(spark, str(tmp_path))),
        [(1, digests[0], "Own-1", ["Own-1"]), (2, digests[1], None, [])],
    )
