"""Removal of lines that many documents share, by look-up in perfect-hash shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.llm import perfect_hash
from txwatch.llm.staging import small_or_shuffled, staged, tidy

MIN_CHARS = 40
MIN_DOCS = 5
SHARD_KEYS = 250_000
TASK_LINES = 500_000
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_INDEX = "shard long, sizes array<long>, bits binary, fingerprints binary, documents binary, last binary"


def _line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, version (of its text), line number and the halves of a 128-bit hash of
    every line whose key has at least `min_chars` code points."""
    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    lines = lines.where(F.char_length("content") >= min_chars)
    lines = lines.select("doc_id", "version", "line", _line_key(F.col("content")).alias("key"))
    halves = (F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))
    return lines.where(F.char_length("key") >= min_chars).select("doc_id", "version", "line", *halves)


def _unsigned(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _shard_index(shared: pa.Table) -> pa.Table:
    """One row with a shard's bit tables and, by slot, each line's fingerprint, number of
    documents and last document."""
    high, low = _unsigned(shared["high"]), _unsigned(shared["low"])
    tables = perfect_hash.build(high, low)
    order = np.argsort(perfect_hash.slots(tables, high, low))
    by_slot = [shared[c].to_numpy()[order].astype(np.int64).tobytes() for c in ("low", "documents", "last")]
    row = [shared["shard"][0].as_py(), [len(t) for t in tables], np.packbits(np.concatenate(tables)).tobytes(), *by_slot]
    kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
    names = ["shard", "sizes", "bits", "fingerprints", "documents", "last"]
    return pa.table([pa.array([v], kind) for v, kind in zip(row, kinds, strict=True)], names)


def _probe(min_docs: int):
    """A function that looks lines up in one shard and returns those to drop."""

    def look_up(index: pa.Table, lines: pa.Table) -> pa.Table:
        lines = lines.select(["doc_id", "version", "line", "high", "low"])
        if not index.num_rows or not lines.num_rows:
            return lines.slice(0, 0).drop_columns(["high", "low"])
        shard = index.slice(0, 1).to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8)).astype(bool)
        ends = np.cumsum(shard["sizes"])
        tables = np.split(bits[: ends[-1]], ends[:-1])
        fingerprints, documents, last = (np.frombuffer(shard[c], np.int64) for c in ("fingerprints", "documents", "last"))
        slot = perfect_hash.slots(tables, _unsigned(lines["high"]), _unsigned(lines["low"]))
        drop = (slot >= 0) & (fingerprints[slot] == lines["low"].to_numpy()) & (documents[slot] >= min_docs)
        is_last = pa.compute.equal(lines["doc_id"], pa.array(last[slot])).fill_null(False).to_numpy()
        return lines.filter(pa.array(drop & ~is_last)).drop_columns(["high", "low"])

    return look_up


@tidy
def lines_to_drop(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """doc_id, version and the numbers of the lines to drop, for documents that have any.

    Lines that several documents share are indexed in shards by hash. All lines are
    then dealt to the shards, not joined with each other; a shard that many lines ask for
    is copied, so that no task gets more than its share of them.
    """
    spark = docs.sparkSession
    lines = staged(_keyed_lines(docs, min_chars), "lines")
    shared = lines.select("high", "low", "doc_id").distinct().groupBy("high", "low")
    shared = shared.agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")).where("documents > 1")
    shared = staged(shared, "shared_lines")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(tasks, shared.count() // SHARD_KEYS)
    share = min(TASK_LINES, 1 + lines.count() // (2 * tasks))
    shard = F.pmod("high", F.lit(shards)).alias("shard")
    index = shared.select(shard, "*").groupBy("shard").applyInArrow(_shard_index, _INDEX)
    asked = lines.groupBy(shard).agg(F.ceil(F.count("*") / share).alias("copies"))
    asked = small_or_shuffled(staged(asked, "shard_copies"))
    index = index.join(asked, "shard").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    copy = F.pmod(F.xxhash64("doc_id", "line"), "copies").alias("copy")
    probes = lines.select("*", shard).join(asked, "shard").select("*", copy)

    place = ("shard", "copy")
    found = index.drop("copies").groupBy(*place).cogroup(probes.drop("copies").groupBy(*place))
    found = found.applyInArrow(_probe(min_docs), "doc_id long, version long, line int")
    return found.groupBy("doc_id", "version").agg(F.collect_set("line").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines that at least `min_docs` documents share, except in the last of them.

    Takes doc_id and text; other columns are ignored. Lines are equal if they are so
    without white space at their ends and with A-Z lower-cased; those of fewer than
    `min_chars` code points always stay. The document with the largest doc_id that
    holds a line keeps it, as often as it has it. Returns doc_id, n_lines, n_dropped and
    kept, the other lines joined by line breaks.

    A null or empty text is one empty line. Rows with the same doc_id count as one
    document; each row comes back. A null doc_id is a document of its own that never keeps a
    shared line. An empty table gives an empty table.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    dropped = lines_to_drop(docs, min_chars, min_docs).toDF("id", "text_version", "dropped")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("text_version"))
    rows = docs.join(dropped, same, "left").select("doc_id", "text", "dropped", F.split("text", "\n", -1).alias("lines"))
    n_lines = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    kept = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return rows.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept"),
    )
