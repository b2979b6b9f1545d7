"""A suffix array over the word codes of a batch of texts, searched for many queries at once."""

from __future__ import annotations

import numpy as np


class WordSuffixes:
    """The suffixes of a batch of texts in the order of their words.

    ``codes`` has a positive code for every word that matters and 0 for any
    other; a suffix ends before the next 0 and with its text, whose first words
    are ``first``. Only stretches of at least ``shortest`` such words are
    sorted. Every sorting round doubles the number of words that are compared,
    so a word repeated a million times takes 20 rounds.
    """

    def __init__(self, codes: np.ndarray, first: np.ndarray, shortest: int = 1):
        n = len(codes)
        self.codes = codes
        stop = np.append(codes == 0, True)
        ends = np.where(stop, np.arange(n + 1), n)
        borders = np.unique(first[(first > 0) & (first < n)])
        # A text's first word also ends the suffixes before it, but not its own.
        ends[borders] = borders
        nearest = np.minimum.accumulate(ends[::-1])[::-1]
        self.left = np.where(stop[:-1], 0, nearest[1:] - np.arange(n))
        opens = self.left > 0
        opens[1:] &= self.left[:-1] != self.left[1:] + 1
        stretch = np.maximum.accumulate(np.where(opens, np.arange(n), 0)) if n else np.zeros(0, np.int64)
        self.order = self._sort(np.flatnonzero((self.left > 0) & (self.left[stretch] >= shortest)))

    def _sort(self, places: np.ndarray) -> np.ndarray:
        n = len(self.codes)
        order = places[np.argsort(self.codes[places], kind="stable")]
        rank = np.zeros(n + 1, np.int64)
        # Slots of the order whose suffixes still equal a neighbour's; a rank is a group's first slot, from 1.
        slots, key, compared = np.arange(len(order)), self.codes[order].astype(np.int64), 1
        while len(slots):
            at = order[slots]
            new = np.append(True, key[1:] != key[:-1])
            rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))] + 1
            alone = new & np.append(new[1:], True)
            more = ~alone & (self.left[at] >= compared)
            slots, at = slots[more], at[more]
            after = np.where(self.left[at] > compared, rank[np.minimum(at + compared, n)], 0)
            key = rank[at] * (n + 2) + after
            by = np.argsort(key, kind="stable")
            order[slots], key = at[by], key[by]
            compared *= 2
        return order

    def starting_with(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of the order whose suffixes begin with each code."""
        heads = self.codes[self.order]
        return np.searchsorted(heads, codes, side="left"), np.searchsorted(heads, codes, side="right")

    def narrowed(self, low: np.ndarray, high: np.ndarray, depth: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts of ranges that agree on ``depth`` words whose next word has each code."""
        begin = self._bound(low, high, depth, codes)
        return begin, self._bound(begin, high, depth, codes + 1)

    def _bound(self, low, high, depth, codes):
        low, high = low.copy(), high.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            place = self.order[middle]
            word = np.where(self.left[place] > depth, self.codes[np.minimum(place + depth, len(self.codes) - 1)], 0)
            less = word < codes[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        return low


def ranges(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of many ranges, and the range that each belongs to."""
    which = np.repeat(np.arange(len(count)), count)
    return which, begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
