"""SentencePiece vocabularies: encoding, decoding and all-segmentation word scores.

A text is cut into marked words: a run of spaces (written as the mark) and what
follows it. No piece of the vocabulary continues past a mark that follows other
characters, or holds a control character, so words that also end before each of
those are independent. The distinct words of a task are sorted,
which lays them out as a trie visited depth-first, and each word reuses the forward
scores of the prefix that it shares with the word before it.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm import text

MARK = "▁"
SPACE = np.zeros(256, bool)
SPACE[0x20] = True
CONTROL = np.zeros(256, bool)
CONTROL[:0x20] = True
KNOWN_WORDS = 250_000


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; what a piece stands for when decoded."""

    ids: dict[str, int]
    scores: dict[str, float]
    surface: list[bytes]
    byte_ids: list[int]
    unknown: float

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model file that has a piece for every byte."""
        import sentencepiece

        m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, scores, surface, byte_ids = {}, {}, [], [0] * 256
        for i in range(m.get_piece_size()):
            piece = m.id_to_piece(i)
            if m.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                surface.append(bytes([int(piece[3:5], 16)]))
            elif m.is_control(i) or m.is_unknown(i):
                surface.append(b"")
            else:
                ids[piece], scores[piece] = i, m.get_score(i)
                surface.append(piece.replace(MARK, " ").encode())
        return cls(ids, scores, surface, byte_ids, min(scores.values()) - 10)

    def with_scores(self, scores: np.ndarray, unknown: float) -> Vocabulary:
        """The same pieces under other scores, given by id."""
        by_piece = {p: float(scores[i]) for p, i in self.ids.items()}
        return Vocabulary(self.ids, by_piece, self.surface, self.byte_ids, unknown)

    def _shared(self, words: list[str]) -> Iterator[tuple[int, str]]:
        """Sorted words with the length of the prefix shared with the word before."""
        before = ""
        for w in words:
            n = 0
            for x, y in zip(before, w):
                if x != y:
                    break
                n += 1
            yield n, w
            before = w

    @cached_property
    def backward(self) -> dict:
        """The pieces as a trie read from their last character: each node maps a character
        to (score and id of the piece that starts there, or None; the next node)."""
        root: dict = {}
        for piece, i in self.ids.items():
            node = root
            for c in piece[:0:-1]:
                node = node.setdefault(c, [None, None, {}])[2]
            node.setdefault(piece[0], [None, None, {}])[:2] = self.scores[piece], i
        return root

    def best_paths(self, words: list[str]) -> list[list[int]]:
        """Piece ids of each word's best-scoring segmentation (Viterbi); `words` sorted.

        A character without a piece of its own is spelled in byte pieces. Between
        equal scores the shorter last piece wins.
        """
        root, unknown, out = self.backward, self.unknown, []
        best, back = [0.0], [(0, None)]
        for shared, w in self._shared(words):
            del best[shared + 1 :], back[shared + 1 :]
            for end in range(shared, len(w)):
                node, j = root, end
                step = node.get(w[j])
                if step is None or step[0] is None:
                    top, way = best[end] + unknown, (end, None)
                else:
                    top, way = best[end] + step[0], (end, step[1])
                while step is not None and j:
                    j -= 1
                    step = step[2].get(w[j])
                    if step is not None and step[0] is not None and best[j] + step[0] > top:
                        top, way = best[j] + step[0], (j, step[1])
                best.append(top)
                back.append(way)
            ids, i = [], len(w)
            while i:
                start, piece = back[i]
                if piece is None:
                    ids += [self.byte_ids[b] for b in reversed(w[start].encode())]
                else:
                    ids.append(piece)
                i = start
            out.append(ids[::-1])
        return out

    def total_scores(self, words: list[str]) -> list[float]:
        """Log of each word's score summed over all segmentations; `words` sorted."""
        root, unknown, out = self.backward, self.unknown, []
        exp, log = math.exp, math.log
        total = [0.0]
        for shared, w in self._shared(words):
            del total[shared + 1 :]
            for end in range(shared, len(w)):
                j = end
                step = root.get(w[j])
                if step is None or step[0] is None:
                    top = total[end] + unknown * len(w[end].encode())
                else:
                    top = total[end] + step[0]
                rest = 0.0
                while step is not None and j:
                    j -= 1
                    step = step[2].get(w[j])
                    if step is not None and step[0] is not None:
                        term = total[j] + step[0]
                        if term > top:
                            rest, top = (rest + 1) * exp(top - term), term
                        else:
                            rest += exp(term - top)
                total.append(top + log(1 + rest) if rest else top)
            out.append(total[-1])
        return out


class WordTable:
    """Values of distinct marked words, kept between pieces of text up to a bound."""

    def __init__(self, evaluate):
        self.evaluate, self.rows, self.values = evaluate, {}, []

    def index(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word, the index of its value in `values`."""
        hashes, first, inverse = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.rows) > KNOWN_WORDS:
            self.rows, self.values = {}, []
        keys = hashes.tolist()
        new = [k for k in range(len(keys)) if keys[k] not in self.rows]
        if new:
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            words = [raw[a:b].decode().replace(" ", MARK) for a, b in spans]
            order = sorted(range(len(new)), key=words.__getitem__)
            for k, value in zip(order, self.evaluate([words[k] for k in order]), strict=True):
                self.rows[keys[new[k]]] = len(self.values)
                self.values.append(value)
        return np.array([self.rows[k] for k in keys], np.int64)[inverse]


def marked_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as (bytes, word starts, word ends, first word of each text and end).

    Each text that is not empty is given a space in front, as the vocabulary expects.
    """
    column = column.fill_null("") if column.null_count else column
    column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise("", column, " "))
    for _, data, offsets in text.pieces(column):
        begins = SPACE[data]
        begins[1:] &= ~SPACE[data[:-1]]
        begins |= CONTROL[data]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        yield data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def _encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """A function that turns a column of texts into lists of piece ids, some texts at a time."""
    # A word's ids are kept as packed bytes, a fraction of a list of numbers.
    table = WordTable(lambda words: (array("i", ids).tobytes() for ids in vocabulary.best_paths(words)))

    def encoded(column: pa.Array) -> Iterator[pa.ListArray]:
        for data, starts, ends, texts in marked_words(column):
            rows = table.index(data, starts, ends)
            used, rows = np.unique(rows, return_inverse=True)
            packed = [table.values[k] for k in used.tolist()]
            sizes = np.array([len(x) // 4 for x in packed], np.int64)
            flat = np.frombuffer(b"".join(packed), np.int32)
            heads = np.cumsum(sizes) - sizes
            ends_at = np.concatenate([[0], np.cumsum(sizes[rows])]).astype(np.int64)
            within = np.arange(ends_at[-1]) - np.repeat(ends_at[:-1], sizes[rows])
            ids = flat[np.repeat(heads[rows], sizes[rows]) + within]
            yield pa.ListArray.from_arrays(ends_at[texts].astype(np.int32), pa.array(ids))

    return encoded


def _decoder(surface: list[bytes]) -> Callable[[pa.Array], pa.Array]:
    """A function that turns lists of piece ids into the texts they spell."""
    sizes = np.array([len(x) for x in surface], np.int64)
    heads = np.cumsum(sizes) - sizes
    flat = np.frombuffer(b"".join(surface), np.uint8)

    def decoded(column: pa.Array) -> pa.Array:
        texts = []
        for ids in column:
            ids = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int64)
            n = sizes[ids]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            texts.append(flat[np.repeat(heads[ids], n) + within].tobytes()[1:].decode(errors="replace"))
        return pa.array(texts, pa.string())

    return decoded


def encode(docs: DataFrame, model_file: str, *kept: str) -> DataFrame:
    """`kept` columns and `piece_ids`, the best-scoring segmentation of each text.

    Whole texts of any length; null and empty texts have no pieces, and repeated rows come
    back as often as they occur. The model file is read once, where the query is built.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary.load(model_file)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoder(Vocabulary(**vocabulary.value))
        for batch in batches:
            done = 0
            for ids in encoded(batch.column(0)):
                others = [c.slice(done, len(ids)) for c in batch.columns[1:]]
                done += len(ids)
                yield pa.RecordBatch.from_arrays([*others, ids], [*kept, "piece_ids"])

    fields = "".join(f"`{name}` {kind}, " for name, kind in docs.select(*kept).dtypes)
    return docs.select("text", *kept).mapInArrow(run, f"{fields}piece_ids array<int>")


def decode(encoded: DataFrame, model_file: str, *kept: str) -> DataFrame:
    """`kept` columns and `decoded`, the text that `piece_ids` spell; null ids spell none."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file).surface)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = _decoder(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], decoded(batch.column(0))], [*kept, "decoded"])

    fields = "".join(f"`{name}` {kind}, " for name, kind in encoded.select(*kept).dtypes)
    return encoded.select("piece_ids", *kept).mapInArrow(run, f"{fields}decoded string")


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, piece_ids, n_pieces and `exact`, whether decoding them gives the text back.

    Ids are decoded where they were made, so a text passes through one Python process."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary.load(model_file)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Vocabulary(**vocabulary.value)
        encoded, decoded = _encoder(model), _decoder(model.surface)
        for batch in batches:
            done = 0
            for ids in encoded(batch.column(1)):
                doc_id, texts = (c.slice(done, len(ids)) for c in batch.columns)
                done += len(ids)
                exact = pc.equal(decoded(ids), texts.fill_null(""))
                columns = [doc_id, ids, pc.list_value_length(ids), exact]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece_ids", "n_pieces", "exact"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece_ids array<int>, n_pieces int, exact boolean")
