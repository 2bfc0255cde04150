"""Toxicity scores from weak supervision: many simple voters, a generative model of
their accuracies and correlations, and a linear classifier trained on its labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.llm import text
from txwatch.llm.staging import small_or_shuffled, staged, tidy

# Insults that vote for "toxic" wherever they occur.
INSULTS = (
    "idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb jerk bastard "
    "asshole bitch fuck shit retard imbecile vermin"
).split()
STEM_BYTES = 6
MARKERS = 60
LABELLED_ROWS = 50_000
VOTE_DENSITY = 0.002
LABEL_ODDS = 3000.0
LETTERS = np.ones(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _word_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: hashes of its words and of the words' first bytes, A-Z lower-cased."""
    for _, data, offsets in text.pieces(column):
        data = text.LOWER_ASCII[data]
        starts, ends, owner = text.word_spans(data, offsets, LETTERS)
        words = text.span_hashes(data, starts, ends)
        stems = text.span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))
        bounds = np.searchsorted(owner, np.arange(len(offsets)))
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            yield words[i:j], stems[i:j]


def find_markers(labelled: DataFrame, n: int = MARKERS) -> np.ndarray:
    """Hashes of the words and word beginnings that set toxic texts apart most.

    `labelled` has text and toxic (0 or 1). A marker's presence must differ between
    the classes by over five standard errors. Counted per document and combined
    before the shuffle; the result has at most `n` hashes.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            seen = [np.unique(np.concatenate(pair)) for pair in _word_hashes(batch.column(0))]
            groups = [[s for s, t in zip(seen, toxic, strict=True) if t == kind] for kind in (True, False)]
            for kind, group in zip((1, 0), groups, strict=True):
                if group:
                    h, c = np.unique(np.concatenate(group), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(h.view(np.int64)), pa.array(c * kind), pa.array(c * (1 - kind))], ["h", "a", "b"]
                    )

    total = labelled.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).first()
    if not total.a or not total.b:
        return np.zeros(0, np.uint64)
    counts = labelled.select("text", "toxic").mapInArrow(count, "h long, a long, b long").groupBy("h")
    rate = (F.col("a") + F.col("b")) / (total.a + total.b)
    error = F.sqrt(rate * (1 - rate) * (1 / total.a + 1 / total.b))
    best = (
        counts.agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .select("h", (F.try_divide(F.col("a") / total.a - F.col("b") / total.b, error)).alias("z"))
        .where("z > 5")
        .orderBy(F.desc("z"), "h")
        .limit(n)
        .collect()
    )
    return np.array([r.h for r in best], np.int64).view(np.uint64)


def _insult_hashes() -> np.ndarray:
    column = pa.array([" ".join(INSULTS)])
    return next(_word_hashes(column))[0]


def marker_counts(docs: DataFrame, markers: np.ndarray, *kept: str) -> DataFrame:
    """`kept` columns, the number of words and how often each marker occurs."""
    order = np.argsort(markers)
    known = markers[order]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rows = [], []
            for pair in _word_hashes(batch.column(0)):
                found = np.zeros(len(known), np.int64)
                for hashes in pair:
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    found += np.bincount(at[known[at] == hashes], minlength=len(known))
                n.append(len(pair[0]))
                rows.append(found[np.argsort(order)])
            flat = pa.array(np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int32))
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(known)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(n, pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
                [*kept, "n_words", "hits"],
            )

    fields = ", ".join(f"{name} {kind}" for name, kind in docs.select(*kept).dtypes)
    return docs.select("text", *kept).mapInArrow(count, f"{fields}, n_words long, hits array<int>")


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    n = batch.column("n_words").to_numpy(zero_copy_only=False)
    hits = batch.column("hits").flatten().to_numpy(zero_copy_only=False)
    return n, hits.reshape(len(n), -1)


def votes_of(n: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """A voter fires where its marker makes up a noticeable share of the words."""
    return hits >= np.maximum(1, VOTE_DENSITY * n[:, None])


class LabelModel:
    """Two-class model of voters: how often each fires per class, and how strongly
    voters depend on one another within a class.

    Fitted by expectation maximisation from sums over all documents. A voter's
    evidence is divided by the sum of its correlations, so copies of one signal
    count about once.
    """

    def __init__(self, fires: np.ndarray, share: float):
        self.fires, self.share = fires, share  # fires: [class, voter]
        self.weight = np.ones(fires.shape[1])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        on = self.weight * np.log(self.fires[1] / self.fires[0])
        off = self.weight * np.log((1 - self.fires[1]) / (1 - self.fires[0]))
        odds = np.log(self.share / (1 - self.share)) + votes @ on + (~votes) @ off
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def sums(self, votes: np.ndarray) -> np.ndarray:
        p = self.posterior(votes)
        v = votes.astype(float)
        return np.stack([(v * q[:, None]).T @ np.column_stack([v, np.ones(len(v))]) for q in (1 - p, p)]), np.array(
            [(1 - p).sum(), p.sum()]
        )

    def update(self, together: np.ndarray, sizes: np.ndarray) -> None:
        self.share = float(np.clip(sizes[1] / max(sizes.sum(), 1), 1e-4, 0.5))
        self.fires = np.clip((together[:, :, -1] + 0.01) / (sizes[:, None] + 1), 1e-5, 1 - 1e-5)
        mean = self.fires[1]
        cov = together[1, :, :-1] / max(sizes[1], 1) - np.outer(mean, mean)
        spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
        correlation = np.clip(cov / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 1)
        self.weight = 1 / correlation.sum(1)


def fit_label_model(counts: DataFrame, start: np.ndarray, share: float, steps: int = 6) -> LabelModel:
    """Fit on the votes of every row of `counts`; the driver sees only sums."""
    model = LabelModel(start, share)
    for _ in range(steps):

        def gather(batches: Iterable[pa.RecordBatch], model: LabelModel = model) -> Iterator[pa.RecordBatch]:
            k = model.fires.shape[1]
            together, sizes = np.zeros((2, k, k + 1)), np.zeros(2)
            for batch in batches:
                t, s = model.sums(votes_of(*_arrays(batch)))
                together, sizes = together + t, sizes + s
            yield pa.RecordBatch.from_pydict({"sums": [np.append(together, sizes).tobytes()]})

        rows = counts.select("n_words", "hits").mapInArrow(gather, "sums binary").rdd
        if rows.getNumPartitions() == 0:
            return model
        sums = rows.map(lambda r: np.frombuffer(r.sums)).treeReduce(np.add)
        k = start.shape[1]
        model.update(sums[:-2].reshape(2, k, k + 1), sums[-2:])
    return model


def _features(n: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return np.column_stack([hits / np.sqrt(np.maximum(n, 1))[:, None], np.ones(len(n))])


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 0.01, steps: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last column is the bias."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge + 1e-6), x.T @ (p - target) + ridge * w)
        w -= np.clip(step, -5, 5)
    return w


@tidy
def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Score every whole text for toxicity, 0 to 1.

    `docs` has doc_id and text, `labels` doc_id and toxic; other columns are not
    read. Only rows where `learn_from` holds teach anything. Voters are the insult
    words and the markers found in at most LABELLED_ROWS labelled texts; the label
    model is fitted on the votes of all texts to learn from; the classifier is
    fitted on its labels for the labelled texts, where the given label joins as one
    more voter. Returns doc_id, score and predicted (1 where score >= 0.5). Null and
    empty texts get the score of a text without any marker. Without usable labels only
    the insult words vote. An empty table gives an empty table.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where("toxic in (0, 1)").where(learn_from)
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS).dropDuplicates(["doc_id"])
    labels = staged(labels, "labels")
    labelled = staged(docs.join(small_or_shuffled(labels), "doc_id").select("text", "toxic"), "labelled")
    markers = np.unique(np.concatenate([_insult_hashes(), find_markers(labelled)]))

    counts = staged(marker_counts(docs, markers, "doc_id"), "markers")
    table = marker_counts(labelled, markers, "toxic").toArrow().combine_chunks()
    n, hits = _arrays(table.to_batches()[0]) if len(table) else (np.zeros(0), np.zeros((0, len(markers)), int))
    toxic = table.column("toxic").to_numpy().astype(bool) if len(table) else np.zeros(0, bool)
    votes = votes_of(n, hits)
    start = np.stack([(votes[toxic == kind].sum(0) + 0.1 * (1 + 8 * kind)) / ((toxic == kind).sum() + 1) for kind in (0, 1)])
    start = np.clip(start, 1e-4, 1 - 1e-4)
    share = float(np.clip(toxic.mean(), 0.01, 0.5)) if len(toxic) else 0.05
    model = fit_label_model(counts.where(learn_from), start, share)

    odds = model.posterior(votes)
    odds = odds / (1 - odds) * np.where(toxic, LABEL_ODDS, 1 / LABEL_ODDS)
    examples, target = _features(n, hits), odds / (1 + odds)
    if not toxic.any() or toxic.all():
        one = np.eye(len(markers), dtype=int)
        examples = _features(np.full(2 * len(one), 100), np.vstack([one, 0 * one]))
        target = np.repeat([1.0, 0.0], len(one))
    weights = fit_linear(examples, target)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = 1 / (1 + np.exp(-np.clip(_features(*_arrays(batch)) @ weights, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return counts.mapInArrow(score, "doc_id long, score double, predicted int")
