"""Removal of shared lines against a plain Python version."""

import random
from collections import defaultdict

import numpy as np

from txwatch.llm import perfect_hash
from txwatch.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def key(line):
    return line.strip(SPACE).translate(LOWER)


def expected(rows, min_chars, min_docs):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            ids = holders[key(line)]
            if len(key(line)) < min_chars or len(ids) < min_docs or doc_id == max(i for i in ids if i is not None):
                kept.append(line)
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def check(spark, rows, min_chars, min_docs):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, version string")
    got = sorted(map(tuple, drop_repeated_lines(docs, min_chars, min_docs).collect()), key=repr)
    assert got == expected(rows, min_chars, min_docs)


def test_matches_plain_version(spark):
    draw = random.Random(3)
    stock = ["Shared LINE", "shared line", "\t shared line \r", "Ärger und Öl", "ärger und öl", "ab", "", " ", " shared line", "𝄞𝄞𝄞𝄞𝄞"]
    rows = [(i, "\n".join(draw.choices([*stock, f"own {i} line"], k=draw.randrange(1, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n" * 50), (5, "shared line\nab"), (7, rows[7][1]), (None, "shared line\nmine alone")]
    check(spark, rows, 5, 3)


def test_common_line_and_long_text(spark):
    line = "A notice that stands in every one of these documents"
    rows = [(i, f"{line}\nbody {i}") for i in range(400)] + [(400, f"{line}\n" * 20_000)] + [(401, "short\n" * 20_000)]
    check(spark, rows, 40, 5)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_key_has_its_own_slot():
    draw = np.random.default_rng(1)
    high, low = draw.integers(0, 50, 3000, np.uint64), np.arange(3000, dtype=np.uint64)
    tables = perfect_hash.build(high, low)
    assert sorted(perfect_hash.slots(tables, high, low)) == list(range(3000))
    assert perfect_hash.slots(tables, low, high).max() < 3000
