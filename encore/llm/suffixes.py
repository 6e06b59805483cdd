"""Suffix arrays in numpy, and the distinct strings of one length that they list."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def words_of(text: bytes) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts like them."""
    padded = text + bytes(8)
    return np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)


def suffix_order(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text sorted by their first ``depth`` bytes or more.

    Larsson-Sadakane refinement: groups of positions that are still equal are
    sorted by the rank of what follows them, which doubles the depth each time;
    groups of one are never looked at again.  Also says which positions share at
    least half of ``depth`` bytes with the one before them in the order.
    """
    n = len(words)
    order = np.argsort(words)
    found = words[order]
    opens = np.concatenate(([True], found[1:] != found[:-1]))  # where a group starts
    rank = np.full(n + depth, -1, np.int64)
    index = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(opens, index, 0))
    known, close = 8, ~opens
    while known < depth:
        close = ~opens
        at = np.flatnonzero(~opens | np.concatenate((~opens[1:], [False])))
        if not len(at):
            break
        members = order[at]
        key = rank[members] * (n + 1) + rank[members + known] + 1
        place = np.argsort(key)
        members, key = members[place], key[place]
        order[at] = members
        opens[at] = np.concatenate(([True], key[1:] != key[:-1]))
        rank[members] = np.maximum.accumulate(np.where(opens[at], at, 0))
        known *= 2
    return order, close


def common_prefixes(words: np.ndarray, order: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Bytes each suffix shares with the one before it in the order, if ``close``; else 0.

    Kasai's rule: where the suffixes before two neighbouring positions are
    neighbours too, the second pair shares one byte less than the first.  Only
    the first pair of such a run is compared byte by byte.
    """
    n = len(order)
    before = np.full(n, -2, np.int64)
    before[order[1:][close[1:]]] = order[:-1][close[1:]]
    first = np.flatnonzero((before >= 0) & np.concatenate(([True], before[1:] != before[:-1] + 1)))
    shared = np.zeros(n, np.int64)
    at, depth = first, 0
    while len(at):
        a, b = at + depth, before[at] + depth
        inside = np.maximum(a, b) < n
        at, a, b = at[inside], a[inside], b[inside]
        differing = words[a] ^ words[b]
        same = differing == 0
        # The first byte that differs is that of the highest bit set.
        high = np.frexp((differing[~same] >> np.uint64(8)).astype(float) + 0.0)[1]
        shared[at[~same]] = depth + np.where(high > 0, (56 - high) // 8, 7)
        shared[at[same]] = depth + 8
        at, depth = at[same], depth + 8
    run = np.zeros(n, np.int64)
    run[first] = first
    run = np.maximum.accumulate(run)
    return np.where(before >= 0, np.maximum(shared[run] - (np.arange(n) - run), 0), 0)[order]


@dataclass
class Shard:
    """The distinct strings of ``width`` bytes at some positions of a text, sorted."""

    words: np.ndarray
    width: int
    group: np.ndarray  # of each position its string, or -1
    sample: np.ndarray  # of each string one position

    @classmethod
    def of(cls, text: bytes, valid: np.ndarray, width: int) -> "Shard":
        words = words_of(text)
        order, close = suffix_order(words, width)
        number = np.cumsum(common_prefixes(words, order, close) < width)  # of the string at each place in the order
        kept = valid[order]
        order, number = order[kept], number[kept]
        opens = np.diff(number, prepend=-1) != 0
        group = np.full(len(words), -1, np.int64)
        group[order] = np.cumsum(opens) - 1
        return cls(words, width, group, order[opens])

    def find(self, other: "Shard") -> tuple[np.ndarray, np.ndarray]:
        """Pairs of equal strings, as numbers here and in ``other``, by binary search.

        Eight bytes at a time, each string of ``other`` narrows the range of
        strings here that agree with it so far.
        """
        asked = np.arange(len(other.sample))
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.sample), np.int64)
        for depth in [*range(0, self.width - 7, 8), self.width - 8]:
            wanted = other.words[other.sample[asked] + depth]
            word = lambda i, d=depth: self.words[self.sample[i] + d]
            low, high = bisect(word, wanted, low, high, left=True), bisect(word, wanted, low, high, left=False)
            hit = low < high
            asked, low, high = asked[hit], low[hit], high[hit]
        return low, asked


def bisect(word, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, left: bool) -> np.ndarray:
    """For each wanted value, where it would go within its own sorted range."""
    low, high = low.copy(), high.copy()
    open_at = np.flatnonzero(low < high)
    while len(open_at):
        middle = (low[open_at] + high[open_at]) // 2
        found, value = word(middle), wanted[open_at]
        after = found < value if left else found <= value
        low[open_at[after]] = middle[after] + 1
        high[open_at[~after]] = middle[~after]
        open_at = open_at[low[open_at] < high[open_at]]
    return low
