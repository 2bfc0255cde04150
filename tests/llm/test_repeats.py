"""Removed bytes against a plain search over all strings of all documents."""

import random

import pytest

from txwatch.llm import repeats


def expected(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i in sorted(data):
        for k in range(len(data[i]) - length + 1):
            first.setdefault(data[i][k : k + length], i)
    out = {}
    for i, b in data.items():
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if first[b[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("shard", [1 << 20, 300])
def test_matches_plain_search(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    rng = random.Random(5)
    # Made-up texts from few syllables, with copies, edited copies, shared passages and runs.
    prose = lambda n: "".join(rng.choice(["the ", "of ", "ünd ", "er", "an", "ti", ". "]) for _ in range(n))
    base, shared = prose(200), prose(40)
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 130, base, base, base[:100] + "X" + base[100:], prose(100) + shared + prose(50)]
    texts += [shared + prose(90) + shared, prose(300), prose(80) + base[57:190], base + base, "a" * 50, " " + base] + [base[:300]] * 20
    texts = dict(enumerate(texts))
    rows = list(texts.items())
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    want = expected(texts, 50)
    assert {i for i in want if got.get(i) != want[i]} == set()
    assert len(got) == len(texts)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
