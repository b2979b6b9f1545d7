"""Suffix sorting in two linear passes over groups of suffixes.

The first pass gathers suffixes that start with the same Lyndon word. Groups
are taken from the greatest down; each suffix points to the nearest smaller one
before it, and suffixes pointed to equally often move up together. The second
pass reads the order off the groups by following the same pointers. Many short
texts go through both passes side by side: each step takes the next group of
all of them at once.
"""

from __future__ import annotations

import numpy as np


#: So many texts must be left for a step over all of them to pay; the longest are sorted one by one.
SIDE_BY_SIDE = 48


def suffix_arrays(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The suffix order of every text in turn; ``starts`` are the texts' first places, none is empty.

    Suffixes end with their own text. Symbols are integers from 0 to 255.
    """
    lengths = np.diff(np.append(starts, len(text)))
    out = np.empty(len(text), np.int64)
    by_length = np.argsort(lengths, kind="stable")
    alone = max(0, len(starts) - SIDE_BY_SIDE)
    for k in by_length[alone:]:
        a, b = starts[k], starts[k] + lengths[k]
        out[a:b] = a + suffix_array(text[a:b])
    short = np.sort(by_length[:alone])
    if len(short):
        own = _spans(starts[short], lengths[short])
        out[own] = own[_side_by_side(text[own], lengths[short])]
    return out


def _spans(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    return np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)


def _side_by_side(text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """:func:`suffix_arrays` with one step for the next group, or the next place, of every text.

    Each text is preceded by a node that is smaller than all suffixes, so that
    pointers stop there.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    named = owner * 256 + text
    order = np.argsort(named, kind="stable")
    first = np.searchsorted(named[order], named[order])
    node = np.arange(len(text)) + owner + 1
    order = node[order]
    group, place = np.full(len(text) + len(lengths), -1), np.zeros(len(text) + len(lengths), np.int64)
    group[order], place[order] = first, np.arange(len(text))
    begin = np.cumsum(lengths) - lengths
    previous = _groups_side_by_side(order, place, group, np.bincount(first, minlength=len(text)), begin, begin + lengths)

    out, free, placed = np.empty(len(text), np.int64), np.arange(len(text)), group < 0
    at, step, live = node[begin + lengths - 1], -1, np.arange(len(lengths))
    while len(live):
        if step >= 0:
            at = out[begin[live] + step] - 1
        at = at[~placed[at]]
        while len(at):
            to = group[at]
            out[free[to]] = at
            free[to] += 1
            placed[at] = True
            at = previous[at]
            at = at[~placed[at]]
        step += 1
        live = live[lengths[live] > step]
    return out - owner - 1


def _groups_side_by_side(order: np.ndarray, place: np.ndarray, group: np.ndarray, size: np.ndarray, begin: np.ndarray,
                         end: np.ndarray) -> np.ndarray:
    """:func:`_lyndon_groups` for all texts; changes ``group`` in place and returns the pointers."""
    previous, pointed = np.zeros(len(group), np.int64), np.zeros(len(group), bool)
    while len(begin):
        current = group[order[end - 1]]
        length = end - current
        members, limit = np.sort(order[_spans(current, length)]), np.repeat(current, length)
        to = members - 1
        left = np.flatnonzero(group[to] > limit)
        while len(left):
            to[left] = previous[to[left]]
            left = left[group[to[left]] > limit[left]]
        previous[members] = to
        # Pointers to a suffix of the same group go on to where that one points.
        left = np.flatnonzero(group[to] == limit)
        while len(left):
            to[left] = previous[to[left]]
            previous[members[left]] = to[left]
            left = left[group[to[left]] == limit[left]]
        moved, times = np.unique(to[group[to] >= 0], return_counts=True)
        if len(moved):
            _move_up(moved, times, order, place, group, size, pointed)
        more = current > begin
        begin, end = begin[more], current[more]
    return previous


def _move_up(moved: np.ndarray, times: np.ndarray, order: np.ndarray, place: np.ndarray, group: np.ndarray, size: np.ndarray,
             pointed: np.ndarray) -> None:
    """Move suffixes to the end of their groups, those pointed to most often last, as groups of their own."""
    by_group = np.lexsort((times, group[moved]))
    moved, times = moved[by_group], times[by_group]
    old = group[moved]
    opens = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
    count = np.diff(np.append(opens, len(old)))
    kept_end = np.repeat(old[opens] + size[old[opens]] - count, count)
    target, source = kept_end + np.arange(len(old)) - np.repeat(opens, count), place[moved]
    pointed[moved] = True
    displaced, vacated = order[target], np.sort(source[source < kept_end])
    displaced = displaced[~pointed[displaced]]
    pointed[moved] = False
    order[vacated], place[displaced] = displaced, vacated
    order[target], place[moved] = moved, target
    size[old[opens]] -= count
    runs = np.flatnonzero(np.concatenate([[True], (old[1:] != old[:-1]) | (times[1:] != times[:-1])]))
    lengths = np.diff(np.append(runs, len(old)))
    size[target[runs]] = lengths
    group[moved] = np.repeat(target[runs], lengths)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (small non-negative integers) in lexicographic order."""
    order = np.argsort(text, kind="stable")
    symbols = text[order]
    first = np.searchsorted(symbols, symbols, side="left")
    group, place = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    group[order], place[order] = first, np.arange(len(text))
    starts, sizes = np.unique(first, return_counts=True)
    group, previous = _lyndon_groups(order.tolist(), place.tolist(), group.tolist(),
                                     dict(zip(starts.tolist(), sizes.tolist())))
    return np.array(_emit(group, previous), np.int64)


def _lyndon_groups(order: list[int], place: list[int], group: list[int],
                   size: dict[int, int]) -> tuple[list[int], list[int]]:
    """Each suffix's group, named by its first place in the order, and its previous smaller suffix."""
    previous = [-1] * len(order)
    end = len(order)
    while end:
        current = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[current:end]) if end - current > 1 else order[current:end]:
            j = i - 1
            while j >= 0 and group[j] >= current:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for times, old in sorted(moves) if len(moves) > 1 else moves:
            moved = moves[times, old]
            last = old + size[old]
            for j in moved:
                last -= 1
                other, at = order[last], place[j]
                order[last], order[at] = j, other
                place[j], place[other] = last, at
            size[old] = last - old
            size[last] = len(moved)
            for j in moved:
                group[j] = last
        end = current
    return group, previous


def _emit(group: list[int], previous: list[int]) -> list[int]:
    """The suffix order: each suffix places those that end where it starts."""
    n = len(group)
    out, free, placed = [0] * n, list(range(n)), [False] * n
    j = n - 1
    for i in range(-1, n):
        if i >= 0:
            j = out[i] - 1
        while j >= 0 and not placed[j]:
            at = group[j]
            out[free[at]] = j
            free[at] += 1
            placed[j] = True
            j = previous[j]
    return out
