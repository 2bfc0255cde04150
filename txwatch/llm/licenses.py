"""Licence scan: canonical digests of whole texts and lines joined to known licences."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Published licence texts and notices by SPDX identifier. Longer texts are in the files
# of TEXTS, named <identifier>.txt; further wordings of one licence end in ~2, ~3 and so on.
TEXTS = Path(__file__).parent / "license_texts"
_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_GNU = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
KNOWN = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    *(("ISC", title + _ISC.format(", provided that the above copyright notice and this permission notice appear in all copies")) for title in ("", "ISC License\n", "The ISC License\n")),
    *(("0BSD", title + _ISC.format("")) for title in ("", "BSD Zero Clause License\n", "Zero-Clause BSD\n")),
    *(("BSD-2-Clause", title + _BSD2 + _WARRANTY) for title in ("", "BSD 2-Clause License\n")),
    *(("BSD-3-Clause", title + _BSD2 + _BSD3 + _WARRANTY) for title in ("", "BSD 3-Clause License\n")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    *((f"GPL-{v}.0-or-later", _GNU.format(what, "", v)) for v in "23" for what in ("program", "library", "file")),
    *((f"LGPL-{v}-or-later", _GNU.format(what, "Lesser ", v.removesuffix(".0"))) for v in ("2.1", "3.0") for what in ("program", "library", "file")),
    ("AGPL-3.0-or-later", _GNU.format("program", "Affero ", 3)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
)
# Spellings that the licence matching guidelines treat as the same word.
EQUIVALENT = (("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"), ("https", "http"))
# Lines that state a copyright: a sign, year, placeholder or name follows the word. Other
# lines may start with it where a licence text is wrapped, or with (c) in a list.
COPYRIGHT = (
    r"(?m)^[^\w\n(©]*(?:(?i:copyright)[^\w\n]*(?:(?i:\(c\))|©|\d{4}|[\[<{])"
    r"|Copyright[ \t:,]+(?:by[ \t]+)?(?!Holder|Owner|Notice|License|Law|Act|Statement)\p{Lu}"
    r"|(?i:\(c\))[^\n]*\b(?:19|20)\d{2}\b|(?i:\(c\))[ \t]*(?i:copyright)\b|©|(?i:all rights reserved)[. \t]*$).*$"
)


def canonical_lines(column: str | Column) -> Column:
    """Text without what may differ between copies of one licence: case, lines that
    state a copyright, punctuation, spaces and equivalent spellings. Line breaks stay."""
    c = F.lower(F.regexp_replace(column, COPYRIGHT, ""))
    c = F.regexp_replace(c, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in EQUIVALENT:
        c = F.replace(c, F.lit(other), F.lit(usual))
    return c


def whole(lines: str | Column) -> Column:
    return F.trim(F.regexp_replace(lines, r" *\n[ \n]*", " "))


def license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look up every whole text, and each of its lines, among known licences.

    `docs` has doc_id and text, `known` license and text; other columns are ignored.
    Returns per document doc_id, text_license (the whole text is that licence) and
    line_licenses (sorted licences that single lines or paragraphs state; empty without any). Null
    and empty texts match nothing, repeated known texts count once, and of several
    licences with one canonical text the first by name is taken. An empty table gives an empty table.

    Only digests are compared, so the join is one hash lookup per text, paragraph or line.
    """
    catalogue = known.select("license", whole(canonical_lines("text")).alias("text")).where("text <> ''")
    catalogue = catalogue.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("license").alias("license"))
    lines = docs.select("doc_id", canonical_lines("text").alias("text"))
    paragraphs = F.transform(F.filter(F.split("text", r"\n *\n[ \n]*"), lambda p: p.contains("\n")), whole)
    paragraphs = F.array_remove(paragraphs, whole("text"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array(whole("text")), F.split("text", "\n"), paragraphs)).alias("part", "text"))
    found = (
        parts.select("doc_id", "part", F.trim("text").alias("text"))
        .where("text <> ''")
        .select("doc_id", "part", F.sha2("text", 256).alias("digest"))
        .join(F.broadcast(catalogue) if known.limit(1001).count() <= 1000 else catalogue, "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("part") == 0, F.col("license"))).alias("text_license"),
            F.sort_array(F.collect_set(F.when(F.col("part") > 0, F.col("license")))).alias("line_licenses"),
        )
    )
    return (
        docs.select("doc_id")
        .join(found, "doc_id", "left")
        .withColumn("line_licenses", F.coalesce("line_licenses", F.array().cast("array<string>")))
    )


def known_licenses(spark) -> DataFrame:
    """The licence texts and notices that this module and its text files state.

    Texts also count without the instructions after their terms, and without the
    line that ends the terms.
    """
    known = list(KNOWN)
    for path in sorted(TEXTS.glob("*.txt")):
        name, text = path.stem.split("~")[0], path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        known += [(name, text), (name, terms), (name, terms + end)]
    known += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in known})]
    return spark.createDataFrame(known, "license string, text string")
