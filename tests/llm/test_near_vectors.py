"""Links and groups of vectors against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from txwatch.llm import near_vectors


def expected(rows, cosine):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(good)
    x = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    group = {i: i for i, _ in rows}
    links = dict.fromkeys(group, 0) | dict(zip(ids, near.sum(1).tolist(), strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in zip(*np.nonzero(near), strict=True):
            low = min(group[ids[a]], group[ids[b]])
            changed |= group[ids[a]] != low or group[ids[b]] != low
            group[ids[a]] = group[ids[b]] = low
    return {i: (links[i], group[i], group[i] == i) for i in group}


@pytest.mark.parametrize("chunk_rows", [500_000, 300])
def test_matches_all_pairs(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(near_vectors, "CHUNK_BYTES", chunk_rows * 16 * 8)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    x = np.repeat(base, rng.integers(1, 40, 40), axis=0)
    x = x + 0.1 * rng.normal(size=x.shape)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, x[0].tolist(), x[0].tolist(), (x[5] * 1e-100).tolist()]
    rows = list(enumerate(odd + x.tolist()))
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cell int")
    got = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_duplicate_vectors(table).collect()}
    want = expected(rows, 0.9)
    assert len(got) == len(rows)
    assert got == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.near_duplicate_vectors(empty).count() == 0


def test_large_group_keeps_every_link(spark):
    n = 24_000
    noise = np.random.default_rng(5).normal(size=(n, 15))
    x = np.hstack([np.ones((n, 1)), 0.2 * noise / np.linalg.norm(noise, axis=1, keepdims=True)])
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(x)}))
    got = near_vectors.near_duplicate_vectors(table).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in got] == [(n - 1, 0, n)]


def test_queries_are_taken_batch_by_batch():
    x = np.tile([[0.6, 0.8]], (9, 1))
    taken = []

    def batches():
        for k in range(0, 9, 3):
            taken.append(k)
            yield np.arange(k, k + 3), x[k : k + 3]

    found = near_vectors.compare(batches(), np.arange(9), np.ones(9), x, 0.9)
    for k in range(0, 9, 3):
        own, _, links = next(found)
        assert taken[-1] == k and own.tolist() == [k, k + 1, k + 2] and links.tolist() == [8, 8, 8]
