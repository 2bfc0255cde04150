"""Similarity join of documents on word shingles by rare-first prefix filtering."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.llm import text
from txwatch.llm.components import connected_components
from txwatch.llm.staging import small_or_shuffled, staged, tidy

WORDS = 5
PERCENT = 75
SKETCH_BITS = 18
PARITY_WORDS = 8
HASH_BITS = 48


def shingle_set(words: np.ndarray, width: int = WORDS) -> np.ndarray:
    return np.unique(text.shingle_hashes(words, width))


def frequency_sketch(docs: DataFrame, width: int = WORDS) -> np.ndarray:
    """Occurrences of all shingles of all documents in 2**SKETCH_BITS hash buckets.

    The table has one size whatever the corpus; a shingle that is frequent in the
    corpus lifts its bucket far above the rest.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for words in text.word_lists(batch.column(0)):
                buckets = text.shingle_hashes(words, width) >> np.uint64(64 - SKETCH_BITS)
                np.add.at(total, buckets.astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    parts = docs.select("text").mapInArrow(count, "counts binary").rdd
    if parts.getNumPartitions() == 0:
        return np.zeros(1 << SKETCH_BITS, np.int64)
    return parts.map(lambda row: np.frombuffer(row.counts, np.int64)).treeReduce(np.add)


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column with one list of whole numbers per array."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: set size, 128-bit set digest, parity of the number of
    shingles in each of 512 hash ranges, and its prefix: the rarest shingles, at least one of which any
    document that is similar enough must have in its own prefix."""
    rarity = docs.sparkSession.sparkContext.broadcast(frequency_sketch(docs, width))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, first, second, parity, prefixes = [], [], [], [], []
            for words in text.word_lists(batch.column(1)):
                s = shingle_set(words, width)
                n.append(len(s))
                first.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(text.mix(s).sum(dtype=np.uint64).view(np.int64)))
                ones = np.bincount((s & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS)
                parity.append(np.packbits((ones & 1).astype(bool)).view(np.int64))
                keep = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                counts = rarity.value[(s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                rare = s[np.argsort(counts, kind="stable")[:keep]]
                prefixes.append((rare >> np.uint64(64 - HASH_BITS)).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int32()),
                    pa.array(first, pa.int64()),
                    pa.array(second, pa.int64()),
                    lists(parity),
                    lists(prefixes),
                ],
                ["doc_id", "n", "digest_a", "digest_b", "parity", "prefix"],
            )

    schema = "doc_id long, n int, digest_a long, digest_b long, parity array<long>, prefix array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _may_match(percent: int) -> Column:
    """Whether two sets may be similar enough, given their sizes and the positions of a
    shingle that is to be the first of their prefixes' common ones.

    Length: the larger set is not too large for the smaller. Positional: what comes
    before the shingle is missing from the other set, so it must be within what the
    sizes allow.
    """
    needed = F.ceil(percent * (F.col("a_n") + F.col("b_n")) / (100 + percent))
    return (
        (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        & (F.col("a_at") <= F.col("a_n") - needed)
        & (F.col("b_at") <= F.col("b_n") - needed)
    )


def _near_parity(percent: int) -> Column:
    """Suffix filter: each shingle that only one of two sets has flips one bit of their
    parities' difference, so more flips than the similarity allows rule the pair out."""
    flips = sum(
        (F.bit_count(F.col("a_parity")[i].bitwiseXOR(F.col("b_parity")[i])) for i in range(PARITY_WORDS)), F.lit(0)
    )
    return flips * (100 + percent) <= (100 - percent) * (F.col("a_n") + F.col("b_n"))


def _star(members: DataFrame, hubs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs of each shingle's hub (a) with its other members (b) that pass the filters."""
    pairs = members.withColumnsRenamed({"doc": "b", "n": "b_n", "at": "b_at"}).join(hubs, "gram")
    pairs = pairs.where(_may_match(percent)).select("a", "b", "a_n", "b_n").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("doc_id").alias(side), F.col("parity").alias(f"{side}_parity")), side)
    return pairs.where(_near_parity(percent)).select("a", "b")


def _verify(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets reach the similarity."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(text.word_lists(batch.column(2)), text.word_lists(batch.column(3)), strict=True):
                x, y = shingle_set(x, width), shingle_set(y, width)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = staged(pairs, "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(small_or_shuffled(ends), "doc_id", "left_semi")
    joined = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a"
    )
    return staged(joined.select("a", "b", "a_text", "b_text").mapInArrow(check, "a long, b long"), "verified")


def _between_groups(grams: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of the prefix shingles that documents of several groups share, with each
    document's group and `main`, the group that has most of the shingle's documents."""
    found = connected_components(links).withColumnRenamed("node", "doc")
    placed = grams.join(found, "doc", "left").select(
        "gram", "doc", "n", "at", F.coalesce("component", "doc").alias("component")
    )
    main = (
        placed.groupBy("gram", "component")
        .count()
        .groupBy("gram")
        .agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("gram", F.col("most.component").alias("main"))
    )
    return staged(placed.join(main, "gram"), "between")


@tidy
def similar_groups(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity
    of `percent` / 100 or more, directly or through others.

    Takes doc_id and text; other columns are ignored. Returns doc_id, n_shingles
    and component_id, the smallest doc_id of the group. A text of fewer words is one
    shingle; a null, empty or blank text has none and stays alone. An empty table
    gives an empty table.

    Documents with equal sets join through one representative. Among those, a
    prefix shingle first proposes pairs with its smallest document only, then pairs
    of the documents outside its largest group with one member of that group. Both
    are linear in the size of any group. Last, all pairs across the groups found so
    far are proposed, so that no link is missed and pairs within a group are never
    listed.
    """
    signed = staged(signatures(docs, width, percent), "signatures")
    digest = ["n", "digest_a", "digest_b"]
    distinct = signed.where("n > 0").groupBy(*digest).agg(F.min(F.struct("doc_id", "prefix")).alias("one"))
    grams = distinct.select("n", "one.*").select(F.col("doc_id").alias("doc"), "n", F.posexplode("prefix").alias("at", "gram"))
    shared = (
        grams.groupBy("gram")
        .agg(F.min("doc").alias("a"), F.max("doc").alias("last"))
        .where("a < last")
        .select("gram", "a")
    )
    grams = staged(grams.join(shared, "gram"), "grams")

    hubs = grams.where("doc = a").select("gram", "a", F.col("n").alias("a_n"), F.col("at").alias("a_at"))
    links = _verify(_star(grams.where("doc > a").drop("a"), hubs, signed, percent), docs, width, percent)

    between = _between_groups(grams, links)
    hubs = (
        between.where("component = main")
        .groupBy("gram")
        .agg(F.min(F.struct(F.xxhash64("gram", "doc"), "doc", "n", "at")).alias("hub"))
        .select("gram", F.col("hub.doc").alias("a"), F.col("hub.n").alias("a_n"), F.col("hub.at").alias("a_at"))
    )
    outside = between.where("component <> main").drop("component", "main")
    links = links.union(_verify(_star(outside, hubs, signed, percent), docs, width, percent))

    between = _between_groups(grams, links).join(signed.select(F.col("doc_id").alias("doc"), "parity"), "doc")
    a, b = ({"doc": x, "n": f"{x}_n", "at": f"{x}_at", "parity": f"{x}_parity", "component": f"{x}_group"} for x in "ab")
    across = (
        between.where("component <> main")
        .withColumnsRenamed(a)
        .join(between.drop("main").withColumnsRenamed(b), "gram")
        .where("a_group <> b_group and (b_group = main or a < b)")
        .where(_may_match(percent) & _near_parity(percent))
    )
    links = links.union(_verify(across.select("a", "b").distinct(), docs, width, percent))
    found = connected_components(links)

    groups = (
        signed.where("n > 0").groupBy(*digest).agg(F.min("doc_id").alias("node"))
        .join(found, "node", "left")
        .select(*digest, F.coalesce("component", "node").alias("component_id"))
    )
    return signed.join(groups, digest, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
