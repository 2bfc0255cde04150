"""Phrase hits against a plain search of every window in every text."""

import hashlib
import re
import time

import pytest

from txwatch.llm.contamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items, length):
    out = {}
    for doc_id, text in docs:
        w, hit, names = split(text), set(), set()
        for item_id, item in items:
            v = split(item)
            for s in range(max(1, len(v) - length + 1)) if v else ():
                window = v[s : s + length]
                for k in range(len(w) - len(window) + 1):
                    if w[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        names.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc_id] = (len(w), len(hit), len(names), digest, bool(hit))
    return out


ITEMS = [(1, "one two three four five six"), (2, "Two, words"), (10, "É two three four five"), (3, None), (4, "!?"), (1, "one two three four five six"), (5, "the the the the")]
TEXTS = [
    None, "", "...", "zero ONE two; three four five", "one two three x four five six", "two words two WORDS", "é two three four",
    "É two three four five six", "the the the the the the", "three four five six " * 50, "unrelated text altogether", "words two",
]


@pytest.mark.parametrize("length", [4, 10])
def test_matches_plain_search(spark, length):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, term string")
    items = spark.createDataFrame([(*r, 1) for r in ITEMS], "item_id long, text string, position int")
    got = {r.doc_id: tuple(r)[1:6] for r in contamination(docs, items, length).collect()}
    assert got == expected(list(enumerate(TEXTS)), ITEMS, length)
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0
    assert contamination(docs.limit(0), items).count() == 0


def test_one_word_a_million_times(spark):
    docs = spark.createDataFrame([(1, "the " * 1_000_000), (2, "the " * 9)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the " * 10)], "item_id long, text string")
    began = time.monotonic()
    got = {r.doc_id: (r.n_words, r.n_hit) for r in contamination(docs, items).collect()}
    assert got == {1: (1_000_000, 1_000_000), 2: (9, 0)}
    assert time.monotonic() - began < 120
