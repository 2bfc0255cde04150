"""Suffix arrays of byte strings by induced sorting, a whole bucket at a time."""

from __future__ import annotations

import numpy as np

from txwatch.llm import text


def _types(t: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the one that starts a byte later."""
    changes = np.append(np.flatnonzero(t[1:] != t[:-1]), len(t) - 1)
    rises = np.append(t[changes[:-1]] < t[changes[:-1] + 1], False)
    return np.repeat(rises, np.diff(changes, prepend=-1))


def _induce(keys: np.ndarray, wanted: np.ndarray, sources: np.ndarray, last: int | None) -> np.ndarray:
    """Order the `wanted` suffixes from the sorted suffixes in `sources`.

    Goes through the buckets of first bytes in order; each suffix there sends the one
    that starts a byte earlier to the next free place of its own bucket. What falls into
    the current bucket forms the next wave. `last` is sent first, by the empty suffix.
    """
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    if last is not None:
        buckets[keys[last]].append(np.array([last], sources.dtype))
    cuts = np.searchsorted(keys[sources], np.arange(257))
    done = [sources[:0]]

    def send(found: np.ndarray) -> None:
        earlier = found[found > 0] - 1
        earlier = earlier[wanted[earlier]]
        if len(earlier):
            first = keys[earlier]
            order = np.argsort(first, kind="stable")
            earlier, first = earlier[order], first[order]
            ends = [*(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist(), len(first)]
            start = 0
            for end in ends:
                buckets[first[start]].append(earlier[start:end])
                start = end

    for c in range(256):
        seen = 0
        while seen < len(buckets[c]):
            wave = np.concatenate(buckets[c][seen:])
            seen = len(buckets[c])
            done.append(wave)
            send(wave)
        if cuts[c] < cuts[c + 1]:
            send(sources[cuts[c] : cuts[c + 1]])
        buckets[c] = []
    return np.concatenate(done)


def _rank_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names, right for their first `depth` names.

    Names that repeat are told apart by what follows: each round names pairs of names,
    which doubles the length that a name stands for.
    """
    length = 1
    while length < depth and names.max(initial=0) + 1 < len(names):
        after = np.append(names[length:] + 1, np.zeros(min(length, len(names)), names.dtype))
        pairs = names * (len(names) + 1) + after
        order = np.argsort(pairs, kind="stable")
        ranks = np.cumsum(np.append(0, pairs[order][1:] != pairs[order][:-1]))
        names = np.empty_like(names)
        names[order] = ranks
        length *= 2
    return np.argsort(names, kind="stable")


def suffix_array(t: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of the bytes `t`, sorted by their first `depth` bytes or more.

    Suffixes smaller than both neighbours (leftmost-smaller ones) are sorted first: by
    induction within the substrings between them, then as a string of substring names.
    All others are induced from them in two linear passes.
    """
    if len(t) == 0:
        return np.zeros(0, np.int32)
    small = _types(t)
    inverted = 255 - t
    starts = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1

    def all_from(sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        large = _induce(t, ~small, sources, len(t) - 1)
        return large, _induce(inverted, small, large[::-1], None)[::-1]

    if len(starts):
        _, found = all_from(starts[np.argsort(t[starts], kind="stable")])
        marked = np.zeros(len(t), bool)
        marked[starts] = True
        order = found[marked[found]]
        place = np.searchsorted(starts, order)
        names = text.span_hashes(t, starts, np.minimum(np.append(starts[1:], len(t) - 1) + 1, len(t)))
        names[-1] += np.uint64(1)  # only the last one ends with the text
        ranks = np.cumsum(np.append(0, names[place][1:] != names[place][:-1]))
        string = np.empty(len(starts), np.int64)
        string[place] = ranks
        starts = starts[_rank_names(string, depth // 2 + 1)]
    large, smaller = all_from(starts)
    both = np.concatenate([large, smaller])
    return both[np.argsort(t[both], kind="stable")]


def common_prefix(t: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at `a` and `b` share their first `length` bytes (8 or more)."""
    words = np.ndarray((len(t) - 7,), np.dtype("<u8"), t.tobytes(), strides=(1,))
    same = np.arange(len(a))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[words[a[same] + at] == words[b[same] + at]]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out
