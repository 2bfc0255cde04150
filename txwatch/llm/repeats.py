"""Removal of byte strings that an earlier document already has, with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txwatch.llm import text
from txwatch.llm.staging import small_or_shuffled, staged, tidy
from txwatch.llm.suffix_array import common_prefix, suffix_array

LENGTH = 50
GRAM = 16
SHARD_BYTES = 1 << 20
LONGEST_RUN = 255
_HASH_SHIFT = np.uint64(16)


def _sliding_min(v: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        v = np.minimum(v[:-size], v[size:])
        size *= 2
    return np.minimum(v[: len(v) - width + size], v[width - size :]) if width > size else v


def shard_keys(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the `length`-byte strings of some texts into runs with one shard key each.

    The key of a string is the smallest hash of the GRAM-byte strings in it, so equal
    strings have equal keys wherever they occur. Returns each run's first start, its
    number of starts and its key.
    """
    n = len(data) - length + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = data.astype(np.uint64) + np.uint64(1)
    size, factor = 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        h = h[:-size] * np.uint64(factor) + h[size:]
        size, factor = size * 2, factor * factor % (1 << 64)
    keys = _sliding_min(text.mix(h) >> _HASH_SHIFT, length - GRAM + 1)
    crosses = np.zeros(len(data) + 1, np.int64)
    sizes = np.diff(offsets)
    np.add.at(crosses, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
    np.add.at(crosses, offsets[1:], -1)
    valid = np.cumsum(crosses)[:n] == 0 if len(sizes) else np.zeros(n, bool)
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (keys[1:] != keys[:-1])
    starts = np.flatnonzero(begins)
    stops = valid.copy()
    stops[:-1] &= ~valid[1:] | (keys[1:] != keys[:-1])
    n = np.flatnonzero(stops) + 1 - starts
    parts = -(-n // LONGEST_RUN)
    done = LONGEST_RUN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    starts = np.repeat(starts, parts) + done
    return starts, np.minimum(np.repeat(n, parts) - done, LONGEST_RUN), keys[starts]


def _keys(docs: DataFrame, length: int) -> DataFrame:
    """The distinct shard keys of each document's strings."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in text.pieces(batch.column(1)):
                starts, _, keys = shard_keys(data, offsets, length)
                owner = np.searchsorted(offsets, starts, "right") - 1
                order = np.lexsort((keys, owner))
                keys, owner = keys[order], owner[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
                columns = [keys[new].view(np.int64), ids[first + owner[new]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id"])

    return docs.mapInArrow(cut, "key long, doc_id long")


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with their bytes compressed, for a shuffle of whole texts."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text.text_bytes(batch.column(1))
            packed = [
                pa.compress(data[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(offsets, offsets[1:], strict=False)
            ]
            columns = [batch.column(0), pa.array(np.diff(offsets)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "packed"])

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id long, size long, packed binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, starts) for runs of whole texts of packed documents."""
    sizes = batch.column("size").to_numpy()
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first] - sizes[first]
        last = max(int(np.searchsorted(ends, before + text.PIECE_BYTES, "right")), first + 1)
        packed = batch.column("packed")[first:last]
        texts = [pa.decompress(p.as_buffer(), int(n), "zstd", asbytes=True) for p, n in zip(packed, sizes[first:last], strict=True)]
        yield first, np.frombuffer(b"".join(texts), np.uint8), np.append(0, ends[first:last] - before)
        first = last


def _ragged(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given spans of `data` end to end, and their offsets there."""
    offsets = np.append(0, np.cumsum(sizes))
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)], offsets


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _passages(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """The bytes of each run that may repeat, with the places where they occur (pairs of
    document and start, 8 bytes each); equal passages of a batch travel once.

    `shared` has the keys that several documents have, for each of those documents."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("doc_id").to_numpy(), batch.column("keys")
            for first, data, offsets in _unpacked(batch):
                at, n, keys = shard_keys(data, offsets, length)
                keys = keys.view(np.int64)
                found = np.isin(keys, wanted[first : first + len(offsets) - 1].flatten().to_numpy())
                at, n, keys = at[found], n[found], keys[found]
                owner = np.searchsorted(offsets, at, "right") - 1
                hashes = text.span_hashes(data, at, at + n + length - 1)
                order = np.argsort(hashes, kind="stable")
                heads = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)])
                one = order[heads]
                places = np.append(heads, len(order)).astype(np.int32)
                where = np.column_stack([ids[first + owner], at - offsets[owner]])[order]
                passages = _binary(*_ragged(data, at[one], n[one] + length - 1))
                columns = [pa.array(keys[one]), passages, _binary(where.astype("<i8").view(np.uint8).ravel(), 16 * places)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "passage", "places"])

    keys = shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    return _packed(docs).join(keys, "doc_id").mapInArrow(cut, "key long, passage binary, places binary")


def repeated_spans(
    keys: np.ndarray, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, docs: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (document, start, end) whose `length`-byte strings occur in a smaller document.

    The passages of one shard lie end to end in `data`; the i-th has counts[i] places in
    `docs` and `starts`. Equal passages are merged first; those whose key no other one has
    need no comparison. In the suffix array of the others, equal strings are neighbours.
    """
    sizes = np.diff(offsets)
    _, one, same = np.unique(text.span_hashes(data, offsets[:-1], offsets[1:]), return_index=True, return_inverse=True)
    owner = np.repeat(same, counts)
    lowest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(lowest, owner, docs)
    used, at = _ragged(data, offsets[:-1][one], sizes[one])
    n = sizes[one] - length + 1  # string starts of each distinct passage
    head = np.append(0, np.cumsum(n))
    first = np.repeat(lowest, n)

    _, group, members = np.unique(keys[one], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(members[group] > 1)
    if len(mixed):
        t, t_at = _ragged(used, at[:-1][mixed], sizes[one][mixed])
        t = np.append(t, np.zeros(8, np.uint8))
        index = np.full(len(t), -1)
        strings, _ = _ragged(np.arange(len(t)), t_at[:-1], n[mixed])
        index[strings], _ = _ragged(np.arange(len(first)), head[:-1][mixed], n[mixed])
        order = suffix_array(t, length)
        order = order[index[order] >= 0]
        blocks = np.flatnonzero(np.append(True, ~common_prefix(t, order[1:], order[:-1], length)))
        at_string = index[order]
        lows = np.minimum.reduceat(first[at_string], blocks)
        first[at_string] = np.repeat(lows, np.diff(np.append(blocks, len(order))))

    changes = np.append(True, first[1:] != first[:-1])
    changes[head[:-1]] = True
    part = np.flatnonzero(changes)
    ends = np.append(part[1:], len(first))
    passage = np.searchsorted(head, part, "right") - 1
    parts_of = np.bincount(passage, minlength=len(one))
    first_part = np.append(0, np.cumsum(parts_of))[:-1]
    part_at, _ = _ragged(np.arange(len(part)), first_part[owner], parts_of[owner])
    place = np.repeat(np.arange(len(docs)), parts_of[owner])
    keep = first[part[part_at]] < docs[place]
    part_at, place = part_at[keep], place[keep]
    base = starts[place] - head[owner[place]]
    return docs[place], base + part[part_at], base + ends[part_at] + length - 1


def _compare(passages: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks().to_batches()[0]
            data, offsets = text.text_bytes(rows.column("passage"))
            where, ends = text.text_bytes(rows.column("places"))
            ids, starts = np.frombuffer(where.tobytes(), "<i8").reshape(-1, 2).T
            keys = rows.column("key").to_numpy(zero_copy_only=False)
            found = repeated_spans(keys, data, offsets, np.diff(ends) // 16, ids, starts, length)
            return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], ["doc_id", "start", "end"])

        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("passage").nbytes
            if size > SHARD_BYTES:  # cut before the last key, which may go on
                rows = pa.Table.from_batches(held)
                keys = rows.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield flush(rows.slice(0, cut))
                    held = rows.slice(cut).combine_chunks().to_batches()
                    size = sum(b.column("passage").nbytes for b in held)
        if size:
            yield flush(pa.Table.from_batches(held))

    return passages.repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc_id long, start long, end long")


def _merged(spans: DataFrame) -> DataFrame:
    """Maximal removed runs of each document, as sorted lists of starts and ends."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch.column(1):
                start, end = (spans.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                cuts = np.flatnonzero(start[1:] > end[:-1]) + 1
                rows.append((start[np.append(0, cuts)], end[np.append(cuts, len(end)) - 1]))
            columns = [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "starts", "ends"])

    lists = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return lists.mapInArrow(merge, "doc_id long, starts array<long>, ends array<long>")


@tidy
def removed_runs(docs: DataFrame, length: int) -> DataFrame:
    """doc_id and the sorted starts and ends of the runs of bytes to remove from it, for
    documents that have any; `docs` has doc_id and text."""
    same = docs.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    same = docs.select("doc_id", F.sha2("text", 256).alias("digest")).join(same.where("n > 1"), "digest")
    copies = staged(same.where("doc_id > low").select("doc_id"), "copies")
    texts = docs.join(small_or_shuffled(copies), "doc_id", "left_anti")
    key = Window.partitionBy("key")
    shared = (
        _keys(texts, length)
        .select("*", F.min("doc_id").over(key).alias("low"), F.max("doc_id").over(key).alias("high"))
        .where("low < high")
        .select("doc_id", "key")
    )
    spans = _compare(_passages(texts, shared, length), length)
    size = F.octet_length("text").cast("long")
    whole = docs.join(small_or_shuffled(copies), "doc_id", "left_semi").where(size >= length)
    whole = whole.select("doc_id", F.array(F.lit(0).cast("long")).alias("starts"), F.array(size).alias("ends"))
    return _merged(spans).union(whole)


def remove_repeats(docs: DataFrame, length: int = LENGTH, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte that a `length`-byte string covers which also starts in a
    document with a smaller doc_id. Strings are judged on the texts as given.

    Takes doc_id and text; the columns named in `carry` come back as the fields of
    `carried`, others are ignored. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the remaining UTF-8 bytes. A null text is
    empty; texts shorter than `length` stay whole; repetition within one document is kept.
    An empty table gives an empty table.

    Of equal texts only the first is compared with others. Strings are dealt to shards by
    a key that depends on their own bytes. Only passages whose key several documents have
    are cut out and compared, shard by shard.
    """
    fields = F.struct(*carry) if carry else F.struct(F.lit(None).cast("int").alias("none"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", fields.alias("carried"))
    docs = rows.drop("carried")
    removed = removed_runs(docs, length)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, offsets in text.pieces(batch.column(1)):
                for i in range(len(offsets) - 1):
                    own = data[offsets[i] : offsets[i + 1]]
                    starts, ends = (batch.column(k)[first + i].as_py() or [] for k in (2, 3))
                    left = [own[a:b].tobytes() for a, b in zip([0, *ends], [*starts, len(own)], strict=True)]
                    rows.append((len(own), sum(ends) - sum(starts), len(starts), b"".join(left)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "carried"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(4)], names)

    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    rows = rows.join(small_or_shuffled(removed), "doc_id", "left").select("doc_id", "text", "starts", "ends", "carried")
    found = rows.mapInArrow(keep, schema.add(rows.schema["carried"]))
    return found if carry else found.drop("carried")
