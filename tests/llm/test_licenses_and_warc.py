"""Licence look-up and WARC derivatives on small rows made up for the test."""

import textwrap

import pytest

from txwatch.llm import licenses, warc


def test_license_matches(spark):
    mit = "Copyright (c) 2020 Somebody\n" + licenses._MIT.upper().replace(",", " ;")
    texts = [None, "", mit, "prose\nReleased under the MIT licence!", "Released under something"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text_license, r.line_licenses) for r in licenses.license_matches(docs, licenses.known_licenses(spark)).collect()}
    assert got == {0: (None, []), 1: (None, []), 2: ("MIT", []), 3: (None, ["MIT"]), 4: (None, [])}


@pytest.mark.parametrize("width", [60, 72, 78, 79, 80])
def test_wrapped_texts_below_a_copyright_line(spark, width):
    heads = ["(c) 2024 Jane Doe", "© Jane Doe", "Copyright Jane Doe\nAll rights reserved.", "# Copyright (C) 2001, 2024 Jane Doe"]
    whole = [(name, text) for name, text in licenses.KNOWN if len(text) > 600]
    texts = [(name, heads[i % 4] + "\n\n" + textwrap.fill(text, width)) for i, (name, text) in enumerate(whole * 4 + whole[:1])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text_license for r in licenses.license_matches(docs, licenses.known_licenses(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(texts)}


def test_long_texts_and_standard_headers(spark):
    apache = (licenses.TEXTS / "Apache-2.0.txt").read_text()
    header = apache[apache.index("   Copyright [") :].replace("[yyyy] [name of copyright owner]", "2024 Jane Doe")
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,"""
    texts = [apache.replace("[yyyy] [name of copyright owner]", "2024 Jane Doe"), (licenses.TEXTS / "GPL-3.0-only.txt").read_text(), header, gpl]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text_license, r.line_licenses) for r in licenses.license_matches(docs, licenses.known_licenses(spark)).collect()}
    assert (got[0][0], got[1][0]) == ("Apache-2.0", "GPL-3.0-only")
    assert got[2] == (None, ["Apache-2.0"]) and got[3] == (None, ["GPL-3.0-or-later"])


def test_derivatives(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><script>x</script><p>a &amp; b</p>"
    rows = [("<urn:1>", "http://a", "2026", block), (None, None, None, None)]
    got = warc.derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")).collect()
    assert [(r.warc_type, r.refers_to) for r in got] == [("metadata", "<urn:1>"), ("conversion", "<urn:1>"), ("metadata", None), ("conversion", None)]
    assert got[1].content == "T\na & b" and got[3].content == ""
    assert bytes(got[1].record).endswith(b"\r\n\r\nT\na & b\r\n\r\n")
