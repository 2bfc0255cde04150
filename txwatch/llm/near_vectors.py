"""Near-duplicate embeddings by comparing every vector with every other one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.components import connected_components
from txwatch.llm.staging import staged, tidy

COSINE = 0.9
CHUNK_BYTES = 64_000_000  # vectors that each executor holds at a time
QUERIES, SPAN = 512, 4096  # vectors compared in one product


def unit(column: pa.Array, width: int) -> np.ndarray:
    """Rows of length one, filled up with zeros to `width`."""
    x = np.zeros((len(column), width))
    for i, row in enumerate(column):
        x[i, : len(row)] = row.values.to_numpy()
    x /= np.abs(x).max(1, keepdims=True, initial=0)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; `root` maps each node to its group's smallest."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((up := root[root]) != root).any():
            root[:] = up


def compare(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, copies: np.ndarray, x: np.ndarray, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare batches of (ids, vectors) with all of `x`, whose `ids` ascend.

    Gives for each vector with partners its id, one partner and their number, and then
    pairs with number 0 that connect those partners which a vector has in common.
    """
    root = np.arange(len(x))
    for own, q in batches:
        links, partner = np.zeros(len(q)), np.full(len(q), -1)
        itself = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
        itself[ids[itself] != own] = -1
        for start in range(0, len(x), SPAN):
            near = q @ x[start : start + SPAN].T >= cosine
            here = np.flatnonzero((itself >= start) & (itself < start + SPAN))
            near[here, itself[here] - start] = False
            rows = np.flatnonzero(near.any(1))
            if not len(rows):
                continue
            near = near[rows]
            links[rows] += near @ copies[start : start + SPAN]
            partner[rows] = np.where(partner[rows] < 0, start + near.argmax(1), partner[rows])
            near &= root[partner[rows]][:, None] != root[start : start + SPAN]
            of, to = np.nonzero(near)
            unite(root, partner[rows[of]], start + to)
        some = np.flatnonzero(partner >= 0)
        yield own[some], ids[partner[some]], links[some].astype(np.int64)
    moved = np.flatnonzero(root != np.arange(len(x)))
    yield ids[moved], ids[root[moved]], np.zeros(len(moved), np.int64)


@tidy
def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine, in double precision, is `cosine` or more.

    Takes vec_id and embedding; other columns are ignored. Returns vec_id, n_links
    (other vectors linked directly), component_id (smallest vec_id that links reach) and
    kept (vec_id = component_id). Null, empty and zero vectors and those with null or
    non-finite components link with nothing; a shorter vector counts as filled up with
    zeros. Equal vectors are compared as one. An empty table gives an empty table.

    No link is missed: chunks of about CHUNK_BYTES go to all executors one after another,
    and each time every task compares its share of the table with the chunk. Time
    grows with the square of the number of distinct vectors; the memory of a task and
    the work per vector do not depend on how many vectors are alike.
    """
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.size("v") > 0
    usable &= F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("v", lambda c: c != 0)
    distinct = staged(ids.where(usable).groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    width, count = distinct.agg(F.max(F.size("v")), F.count("*")).first()
    if not count:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    context = distinct.sparkSession.sparkContext
    chunks = -(-count * width * 8 // CHUNK_BYTES)
    found = []
    for chunk in range(chunks):
        rows = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).select("v", "vec_id", "copies").toArrow()
        if not rows.num_rows:
            continue
        rows = rows.sort_by("vec_id").combine_chunks()
        shared = context.broadcast((rows["vec_id"].to_numpy(), rows["copies"].to_numpy().astype(float), unit(rows["v"].chunk(0), width)))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            parts = (b.slice(k, QUERIES) for b in batches for k in range(0, b.num_rows, QUERIES))
            queries = ((p.column(1).to_numpy(), unit(p.column(0), width)) for p in parts)
            for links in compare(queries, *shared.value, cosine):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in links], ["a", "b", "links"])

        found.append(staged(distinct.select("v", "vec_id").mapInArrow(search, "a long, b long, links long"), "vector-links"))
        shared.destroy()
    found = reduce(DataFrame.union, found)
    links = found.where("links > 0").groupBy(F.col("a").alias("one")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    groups = (
        distinct.withColumnRenamed("vec_id", "one")
        .join(links, "one", "left")
        .join(groups.withColumnRenamed("node", "one"), "one", "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "one").alias("component_id"))
    )
    return (
        ids.withColumn("v", F.when(usable, F.col("v")))
        .join(groups, "v", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
