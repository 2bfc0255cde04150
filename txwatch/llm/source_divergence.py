"""How the sources of each language differ from one another in their use of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.llm import text
from txwatch.llm.staging import small_or_shuffled, staged, tidy

MIN_DOCS = 3
TERM_RANKS = 200
SCALE = 1_000_000_000
SLAB_POSTINGS = 1_000_000
SLAB_GAIN = 16
NOT_LETTERS = np.zeros(256, bool)
NOT_LETTERS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, its occurrences and the number of texts that have it. Texts
    are counted in pieces, so each term of a piece leaves Python once per group."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"])
            codes: dict[tuple, int] = {}
            group = np.array([codes.setdefault((r["lang"], r["source"]), len(codes)) for r in names.to_pylist()], np.int64)
            langs, sources = (pa.array([k[i] for k in codes], pa.string()) for i in (0, 1))
            for first, data, offsets in text.pieces(batch.column(2)):
                data = text.LOWER_ASCII[data]
                starts, ends, owner = text.word_spans(data, offsets, NOT_LETTERS)
                if not len(starts):
                    continue
                _, at, term = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                # One number per (term, text), then per (term, group).
                pair, times = np.unique(term * len(offsets) + owner, return_counts=True)
                term, owner = np.divmod(pair, len(offsets))
                key, inverse = np.unique(term * len(codes) + group[first + owner], return_inverse=True)
                term, own_group = np.divmod(key, len(codes))
                raw = data.tobytes()
                words = pa.array([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(pa.array(own_group)),
                        sources.take(pa.array(own_group)),
                        words.take(pa.array(term)).cast(pa.string()),
                        pa.array(np.bincount(inverse, times).astype(np.int64)),
                        pa.array(np.bincount(inverse)),
                    ],
                    ["lang", "source", "term", "count", "docs"],
                )

    found = docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, count long, docs long"
    )
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total) in whole numbers; SCALE goes in as two
    factors, so nothing overflows."""
    high, rest = np.divmod((count + 1) * (SCALE // 32_000), total)
    return 1 + high * 32_000 + rest * 32_000 // total


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _slab_gaps(ranks: int):
    """A function that compares all sources of a language over one slab of its terms."""

    def compare(index: pa.Table, peers: pa.Table) -> pa.Table:
        peers, index = peers.sort_by("source").combine_chunks(), index.combine_chunks()
        lang, sources = peers["lang"][0], peers["source"].combine_chunks()
        kept, everything = (max(1, peers[c][0].as_py()) for c in ("terms", "lang_total"))
        totals = peers["total"].to_numpy() + kept
        zero = _share(np.zeros(len(sources), np.int64), totals)
        postings = index["postings"].combine_chunks()
        lengths = postings.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        flat = postings.flatten()
        peer = pa.compute.index_in(flat.field("source"), sources).to_numpy(zero_copy_only=False).astype(np.int64)
        q = _share(flat.field("count").to_numpy(), totals[peer])
        term = np.repeat(np.arange(len(lengths)), lengths)
        common = _share(index["total"].to_numpy(), everything + kept)
        # How often each peer has each share: what a group without the term is held against.
        order = np.lexsort((q, peer))
        new = np.append(True, (np.diff(peer[order]) != 0) | (np.diff(q[order]) != 0))[: len(order)]
        some, times = order[new], np.diff(np.append(np.flatnonzero(new), len(order)))
        bounds = np.searchsorted(peer[order], np.arange(len(sources) + 1))

        tables = []
        for g, source in enumerate(sources):
            own = order[bounds[g] : bounds[g + 1]]
            p, terms = q[own], term[own]
            neither = _gap(zero[g], zero)
            row = neither * len(lengths)
            np.add.at(row, peer[some], times * (_gap(zero[g], q[some]) - neither[peer[some]]))
            level, n = np.unique(p, return_counts=True)
            for share, k in zip(level, n, strict=True):
                row += k * (_gap(share, zero) - neither)
            # Scatter the group's terms along the index into one place per peer.
            size = lengths[terms]
            at = np.arange(size.sum()) + np.repeat(begins[terms] - np.cumsum(size) + size, size)
            p_there, q_there, to = np.repeat(p, size), q[at], peer[at]
            both = _gap(p_there, q_there) - _gap(p_there, zero[to]) - _gap(zero[g], q_there) + neither[to]
            np.add.at(row, to, both)
            others = np.arange(len(sources)) != g
            tables.append(_rows(lang, source, "pair", sources.filter(pa.array(others)), row[others]))

            above = p > common[terms]
            words = index["term"].take(pa.array(terms[above]))
            ranked = _rows(lang, source, "term", words, _gap(p[above], common[terms[above]]))
            tables.append(ranked.sort_by([("value", "descending"), ("item", "ascending")]).slice(0, ranks))
        return pa.concat_tables(tables)

    return compare


def _rows(lang: pa.Scalar, source: pa.Scalar, part: str, items: pa.Array, values: np.ndarray) -> pa.Table:
    constant = [pa.array([v] * len(values), pa.string()) for v in (lang.as_py(), source.as_py(), part)]
    return pa.table([*constant, items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


@tidy
def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, ranks: int = TERM_RANKS) -> DataFrame:
    """Compare the word use of the sources of each language, with each other and with the
    whole language.

    Takes lang, source and text; other columns are ignored. Terms are runs of ASCII letters
    and characters beyond ASCII, A-Z lower-cased; a language keeps those in at least `min_docs`
    of its texts. A source's share p of a term is 1 + floor(10**9 * (count + 1) / (N + V)),
    with N occurrences of kept terms in it and V kept terms in the language; a gap between two
    shares is floor((p - q)**2 / q). Returns lang, source, part, item, value and rank:
    part `pair` has each other source of the language and the sum of gaps to it over all kept
    terms, also those that neither has; part `term` has the `ranks` largest gaps to the
    language as a whole among terms that the source uses more. Equal values rank by item.

    Nulls are empty strings. Repeated rows count as often as they occur. A source without
    terms is compared like any other; where a language keeps no term, all sums are 0. An
    empty table gives an empty table.

    The kept terms are indexed with the sources that have them, and split into slabs.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    posting = F.struct("source", "count")
    index = term_counts(docs).groupBy("lang", "term")
    index = index.agg(F.sum("count").alias("total"), F.sum("docs").alias("docs"), F.collect_list(posting).alias("postings"))
    index = staged(index.where(F.col("docs") >= min_docs).drop("docs"), "term_index")

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.sum(F.size("postings"))
    share = 1 + (index.agg(size).first()[0] or 0) // (2 * tasks)
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"), size.alias("size"))
    used = index.select("lang", F.explode("postings").alias("p")).groupBy("lang", "p.source").agg(F.sum("p.count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
    # A slab returns at most n * (n + ranks) rows for n sources, and takes in far more.
    n = F.count("*").over(Window.partitionBy("lang"))
    slab_size = F.least(F.lit(SLAB_POSTINGS), F.greatest(F.lit(share), SLAB_GAIN * n * (n + ranks)))
    groups = groups.fillna(0).withColumn("slabs", F.greatest(F.lit(1), F.ceil(F.col("size") / slab_size))).drop("size")
    groups = staged(groups, "sources")

    slabs = small_or_shuffled(groups.select("lang", "slabs").distinct())
    terms = index.join(slabs, "lang").withColumn("slab", F.pmod(F.xxhash64("term"), "slabs")).drop("slabs")
    peers = groups.withColumn("slab", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slabs") - 1))).drop("slabs")
    place = ("lang", "slab")
    gaps = terms.groupBy(*place).cogroup(peers.groupBy(*place))
    gaps = staged(
        gaps.applyInArrow(_slab_gaps(ranks), "lang string, source string, part string, item string, value long"), "gaps"
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    sums = gaps.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    pairs = sums.withColumn("rank", F.row_number().over(order))
    best = gaps.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)
    return pairs.union(best)
