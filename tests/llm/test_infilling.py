"""Fill-in-middle examples against a plain Python version."""

import hashlib
import re

import pytest

from txwatch.llm.infilling import fill_in_middle

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo", "one\ntwo\n", "a\r\nb\r\n c\u0085\nd", "é𝄞\n$1\\2\n€\n", "has <M> inside\nx",
    "<S\n<P\n>", "x\n" * 5000 + "end", "long " * 50_000, "<\n" * 40,
]


def expected(doc_id, text, percent, suffix_first, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text, text
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return doc_id, len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text
    return doc_id, len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 0), (0, 50)])
def test_matches_plain_version(spark, percent, suffix_first):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 4)] + [(None, "a\nb\nc", None)] + [(3, "a\nb\nc", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = sorted(map(tuple, fill_in_middle(docs, percent, suffix_first).collect()), key=repr)
    assert got == sorted((expected(i, t, percent, suffix_first) for i, t, _ in rows), key=repr)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
