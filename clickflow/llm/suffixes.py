"""Suffix sorting in linear time by grouping, without renaming and without recursion.

Suffixes are first grouped by their Lyndon prefix, the longest prefix that is smaller than all its
own suffixes. Groups are worked off from the highest to the lowest: each member points to the
nearest earlier suffix of a lower group, and the suffixes pointed at move up within their own
group, the more often the further. A second pass goes through the order found so far and follows
the same pointers to emit the members of each group in their final order.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def _group(symbols: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix, where its group starts in the order, and the pointer to a lower group."""
    size = len(symbols)
    order = sorted(range(size), key=symbols.__getitem__)
    place, start, end = [0] * size, [0] * size, [0] * size
    for at, suffix in enumerate(order):
        place[suffix] = at
        same = at > 0 and symbols[order[at - 1]] == symbols[suffix]
        start[suffix] = start[order[at - 1]] if same else at
        end[start[suffix]] = at + 1
    smaller = [-2] * size
    top = size
    while top:
        first = start[order[top - 1]]
        members = sorted(order[first:top])
        for suffix in members:
            before = suffix - 1
            while before >= 0 and start[before] >= first:
                before = smaller[before]
            smaller[suffix] = before
        top = first
        pointed = Counter(smaller[suffix] for suffix in members)
        pointed.pop(-1, None)
        by_count: dict[int, dict[int, list[int]]] = {}
        for suffix, count in pointed.items():
            by_count.setdefault(count, {}).setdefault(start[suffix], []).append(suffix)
        for count in sorted(by_count, reverse=True):
            for group, moved in by_count[count].items():
                stop = end[group]
                fresh = stop - len(moved)
                if fresh == group:
                    continue
                # Members that move trade places with those at the upper end of their group.
                for at, suffix in enumerate(moved, fresh):
                    other, old = order[at], place[suffix]
                    order[old], place[other] = other, old
                    order[at], place[suffix] = suffix, at
                for suffix in moved:
                    start[suffix] = fresh
                end[group], end[fresh] = fresh, stop
    return start, smaller


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of numbers, in ascending order.

    A suffix that is a prefix of another one comes first. An empty sequence has no suffixes.
    """
    if not len(symbols):
        return np.zeros(0, np.int64)
    # The end of the sequence counts as a symbol below all others.
    ranks = np.unique(symbols, return_inverse=True)[1] + 1
    start, smaller = _group([*ranks.tolist(), 0])
    size = len(start)
    order, free, placed = [-1] * size, list(range(size)), [False] * size
    order[0], placed[size - 1] = size - 1, True
    for at in range(size):
        suffix = order[at] - 1
        while suffix >= 0 and not placed[suffix]:
            group = start[suffix]
            order[free[group]], placed[suffix] = suffix, True
            free[group] += 1
            suffix = smaller[suffix]
    return np.array(order[1:], np.int64)
