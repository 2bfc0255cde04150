"""Quality selection by importance resampling of hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm import text
from txwatch.llm.staging import small_or_shuffled, staged, tidy

BUCKET_BITS = 14
SHARE = 0.8
SMOOTHING = 1.0
EXACT_ROWS = 10_000


def _buckets(words: np.ndarray) -> np.ndarray:
    """Hash buckets of a text's words and word pairs."""
    pairs = text.shingle_hashes(words, 2) if len(words) > 1 else words[:0]
    return (np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of all words and word pairs of all texts, by hash bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for words in text.word_lists(batch.column(0)):
                total += np.bincount(_buckets(words), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    rows = docs.select("text").mapInArrow(count, "counts binary").rdd
    if rows.getNumPartitions() == 0:
        return np.zeros(1 << BUCKET_BITS, np.int64)
    return rows.map(lambda r: np.frombuffer(r.counts, np.int64)).treeReduce(np.add)


def kth_largest(rows: DataFrame, k: int) -> tuple[float, int] | None:
    """The k-th (key, doc_id) by falling key and rising doc_id; None if there are fewer.

    Narrows the range of keys by histograms until few rows are left, so no task sorts
    the table.
    """
    low, high, n = rows.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k < 1 or k > n:
        return None
    while True:
        inside = rows.where(F.col("key").between(low, high))
        bins = 1000
        width = (high - low) / bins
        at = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        groups = inside.groupBy(at.alias("at")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for g in sorted(groups.collect(), key=lambda g: -g["at"]):
            if k <= g.n:
                break
            k -= g.n
        same, (low, high) = (g.low, g.high) == (low, high), (g.low, g.high)
        if g.n <= EXACT_ROWS or low == high or same:
            last = rows.where(F.col("key").between(low, high)).orderBy(F.desc("key"), "doc_id").limit(k)
            row = last.orderBy("key", F.desc("doc_id")).first()
            return row.key, row.doc_id


@tidy
def resample(docs: DataFrame, target_ids: DataFrame, share: float = SHARE, seed: int = 42) -> DataFrame:
    """Select `share` of the texts as if drawn from the distribution of the target texts.

    Target texts are those of `docs` whose doc_id is in `target_ids`. Both models are
    bags of hashed words and word pairs, counted over all texts. A text's log weight is
    the log ratio of its probabilities in the target and the raw model. Adding Gumbel
    noise and keeping the largest keys draws without replacement in proportion to the
    weights; the noise comes from `seed` and doc_id alone, so a rerun selects the same.

    Returns every doc_id with log_weight, key and selected. Null and empty texts have
    weight 0 in log terms; without target texts all weights are equal. An empty table
    gives an empty table.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = target_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    raw = ngram_counts(docs) + SMOOTHING
    target = ngram_counts(docs.join(small_or_shuffled(ids), "doc_id", "left_semi")) + SMOOTHING
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())
    if target.sum() == SMOOTHING * len(target):
        ratio[:] = 0
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for words in text.word_lists(batch.column(1)):
                weights.append(float(shared.value[_buckets(words)].sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = staged(
        docs.mapInArrow(weigh, "doc_id long, log_weight double").withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))),
        "weighed",
    )
    last = kth_largest(weighed, round(share * weighed.count()))
    if last is None:
        return weighed.withColumn("selected", F.lit(False))
    key, doc_id = last
    return weighed.withColumn("selected", (F.col("key") > key) | ((F.col("key") == key) & (F.col("doc_id") <= doc_id)))
