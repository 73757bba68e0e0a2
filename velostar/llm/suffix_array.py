"""Suffix arrays of many short byte strings by two-stage sorting.

Suffixes smaller than their successors are sorted directly. The order of all others follows from
theirs: scanning the buckets of first characters in order, each suffix puts its predecessor behind
those already in its bucket. Common prefixes of neighbours are computed where they do not follow from
the preceding position. Every step works on whole arrays.
"""

from __future__ import annotations

import numpy as np


def _ranks(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For keys in sorted order, the place of the first equal one, returned in the original order."""
    sorted_keys = keys[order]
    first = np.zeros(len(order), dtype=np.int64)
    fresh = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    first[fresh] = fresh
    np.maximum.accumulate(first, out=first)
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = first
    return ranks


def _tied(rank: np.ndarray, among: np.ndarray) -> np.ndarray:
    count = np.bincount(rank[among], minlength=len(rank))
    return among[count[rank[among]] > 1]


def _refine(rank: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> None:
    """Order groups of equal rank by `keys`; all members of a group must be in `tied`."""
    both = (rank[tied].astype(np.uint64) << np.uint64(32)) | keys.astype(np.uint64)
    order = np.argsort(both)
    fresh = _ranks(order, both)
    start = _ranks(order, rank[tied])
    rank[tied] += fresh - start


def _sort_smaller(text: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """The positions of suffixes smaller than their successors, in the suffixes' order.

    `text` has a 0 after every string; each 0 counts as a character of its own, smaller the earlier.
    """
    places = np.flatnonzero(smaller)
    gap = np.diff(places, append=places[-1])
    # The stretch up to the next such suffix, with each character's kind, tells where to sort first.
    kinds = np.concatenate((text.astype(np.uint64) * 2 + smaller, np.zeros(8, np.uint64)))

    def stretch(of: np.ndarray, begin: int, width: int) -> np.ndarray:
        key = np.zeros(len(of), dtype=np.uint64)
        for i in range(begin, begin + width):
            key = (key << np.uint64(10)) | np.where(i <= gap[of], kinds[np.minimum(places[of] + i, len(text))], 0)
        return key

    everything = np.arange(len(places))
    key = stretch(everything, 0, 6)
    rank = _ranks(np.argsort(key), key)
    ends = np.flatnonzero(text[places] == 0)
    rank[ends] = np.arange(len(ends))
    begin = 6
    while len(longer := _tied(rank, np.flatnonzero(gap >= begin))):
        _refine(rank, longer, stretch(longer, begin, 3))
        begin += 3
        if not (gap[longer] >= begin).any():
            break
    tied, step = _tied(rank, everything), 1
    while len(tied):
        _refine(rank, tied, rank[np.minimum(tied + step, len(places) - 1)])
        tied, step = _tied(rank, tied), 2 * step
    order = np.empty(len(places), dtype=np.int64)
    order[rank] = places
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of `text` (characters from 1, a 0 after every string) in order."""
    # A suffix is smaller than its successor if the next different character is larger.
    rises = np.append(text[1:] > text[:-1], True)
    differs = np.append(text[1:] != text[:-1], True)
    at = np.where(differs, np.arange(len(text)), len(text) - 1)
    smaller = rises[np.minimum.accumulate(at[::-1])[::-1]]
    direct = _sort_smaller(text, smaller)
    bounds = np.searchsorted(text[direct], np.arange(int(text.max()) + 2))
    waiting: list[list[np.ndarray]] = [[] for _ in range(len(bounds))]
    done = []
    for char in range(len(bounds) - 1):
        wave = np.concatenate(waiting[char]) if waiting[char] else np.zeros(0, dtype=np.int64)
        bucket = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            wave = before[(text[before] == char) & ~smaller[before]]
            bucket.append(wave)
        whole = np.concatenate([*bucket, direct[bounds[char] : bounds[char + 1]]])
        done.append(whole)
        before = whole[whole > 0] - 1
        before = before[(text[before] > char) & ~smaller[before]]
        chars = text[before]
        order = np.argsort(chars, kind="stable")
        sorted_chars, starts = np.unique(chars[order], return_index=True)
        for c, part in zip(sorted_chars, np.split(before[order], starts[1:])):
            waiting[c].append(part)
    return np.concatenate(done)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per position the suffix before it in `order`, and how long a prefix they share within their strings."""
    n = len(text)
    previous = np.full(n, -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    # One less than at the position before, if that one and its partner start with the same character.
    here = np.arange(1, n)
    partner = previous[1:]
    follows = (partner > 0) & (text[here - 1] == text[partner - 1]) & (text[here - 1] > 0)
    places = np.concatenate(([0], here[~follows]))
    ends = np.flatnonzero(text == 0)
    left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
    data = np.concatenate((np.where(text > 0, text - 1, 0).astype(np.uint8), np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.as_strided(data, (n + 1, 8), (1, 1)).copy().view(">u8")[:, 0]
    limit = np.where(previous[places] >= 0, np.minimum(left[places], left[previous[places]]), 0)
    length = np.zeros(len(places), dtype=np.int64)
    active = np.flatnonzero(limit > 0)
    while len(active):
        a, b = places[active] + length[active], previous[places[active]] + length[active]
        same = words[a] == words[b]
        stop = active[~same]
        unlike = (words[a[~same]] ^ words[b[~same]]).astype(np.uint64)
        unlike &= ~(unlike >> np.uint64(1))  # keeps the highest bit and lets no rounding reach it
        length[stop] += 7 - (np.frexp(unlike.astype(np.float64))[1] - 1) // 8
        length[active[same]] += 8
        active = active[same]
        active = active[length[active] < limit[active]]
    length = np.minimum(length, limit)
    shared = np.zeros(n, dtype=np.int64)
    shared[places] = length
    base = np.zeros(n, dtype=np.int64)
    base[places] = places
    np.maximum.accumulate(base, out=base)
    return previous, np.maximum(shared[base] - (np.arange(n) - base), 0)
