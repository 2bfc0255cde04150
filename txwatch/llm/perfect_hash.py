"""Minimal perfect hashing of 128-bit keys with numpy.

Every key gets its own slot from 0 to n - 1 at about three bits a key. Keys that
are alone in their cell of a bit table keep it; the others go on to a next, smaller table.
"""

from __future__ import annotations

import numpy as np

from txwatch.llm.text import mix

CELLS_PER_KEY = 2


def _cells(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(high ^ mix(low + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)


def build(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """The bit tables for distinct keys, given as two uint64 halves."""
    tables = []
    while len(high):
        size = max(8, CELLS_PER_KEY * len(high))
        cells = _cells(high, low, len(tables), size)
        alone = np.bincount(cells, minlength=size) == 1
        tables.append(alone)
        rest = ~alone[cells]
        high, low = high[rest], low[rest]
    return tables


def slots(tables: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Each key's slot. A key that the tables were not built for gets any slot or -1."""
    found = np.full(len(high), -1, np.int64)
    open_, before = np.arange(len(high)), 0
    for level, table in enumerate(tables):
        rank = np.cumsum(table)
        cells = _cells(high[open_], low[open_], level, len(table))
        own = table[cells]
        found[open_[own]] = before + rank[cells[own]] - 1
        before += int(rank[-1])
        open_ = open_[~own]
    return found
