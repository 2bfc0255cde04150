"""Vectorised word and shingle hashing over Arrow columns of text.

The functions read the UTF-8 bytes of an Arrow string column in place, so no
Python string is made for a document or a word. Work goes in pieces of whole
documents of about `PIECE_BYTES`, which bounds memory whatever the batch size;
one longer document is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SHORT_BYTES = 1 << 12
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and each value's start (n + 1 values). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, starts) for runs of whole texts."""
    data, offsets = text_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept between calls up to the piece size.

    Short spans keep nothing: functions sent to executors carry this module's state, which
    must stay small where queries are built.
    """
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    size = max(n, PIECE_BYTES + 1) if n > SHORT_BYTES else n
    made = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        made.append(np.cumprod(p, dtype=np.uint64))
    if SHORT_BYTES < size <= 4 * PIECE_BYTES:
        _powers[:] = made
    return made[0][:n], made[1][:n]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each maximal run of bytes that are not separators."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    begins[edges] = inside[edges]
    inner = edges[edges > 0]
    ends[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes give equal hashes anywhere."""
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of `width` consecutive word hashes; of all of them together
    where there are fewer; none without words."""
    if len(words) == 0:
        return words
    n = min(width, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i : i + len(total)]
    return mix(total + np.uint64(n))


def word_lists(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """For each text in order, the hashes of its words in order, A-Z lower-cased."""
    for _, data, offsets in pieces(column):
        data = LOWER_ASCII[data]
        starts, ends, text = word_spans(data, offsets, separators)
        hashes = span_hashes(data, starts, ends)
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            yield hashes[bounds[i] : bounds[i + 1]]
