"""Suffix array by grouping suffixes on their Lyndon prefixes, without recursion."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; a suffix that begins another comes first.

    Suffixes start in groups of one first symbol. Groups are taken from the
    highest down. Each member points to the nearest position before it in a lower
    group, and positions pointed to leave their group for a new one right above it,
    the higher the more members point to them. In the end all suffixes of a
    group share their longest Lyndon prefix. The second pass goes through the
    sorted suffixes so far: the one that begins a position earlier, and those it
    points to in turn, each take the next free place in their group.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = np.asarray(symbols)[order]
    heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:n])
    sizes = np.diff(heads, append=n)
    group_of = np.empty(n, np.int64)
    group_of[order] = np.repeat(heads, sizes)
    place_of = np.empty(n, np.int64)
    place_of[order] = np.arange(n)
    slots, group, place, before = order.tolist(), group_of.tolist(), place_of.tolist(), [-1] * n
    size = np.zeros(n + 1, np.int64)
    size[heads] = sizes
    size = size.tolist()

    top = n
    while top:
        start = group[slots[top - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(slots[start:top]) if top - start > 1 else (slots[start],):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        by_count: dict[int, list[int]] = {}
        for p, count in pointed.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            moved = by_count[count]
            for p in moved:
                old = group[p]
                size[old] -= 1
                last = old + size[old]
                here, other = place[p], slots[last]
                slots[here], slots[last], place[other], place[p] = other, p, here, last
            bounds = [group[p] + size[group[p]] for p in moved]
            for p, bound in zip(moved, bounds):
                group[p] = bound
                size[bound] += 1
        top = start

    out, free, waiting = [-1] * n, list(range(n)), [True] * n
    for k in range(-1, n):
        j = (n if k < 0 else out[k]) - 1
        while j >= 0 and waiting[j]:
            waiting[j] = False
            out[free[group[j]]] = j
            free[group[j]] += 1
            j = before[j]
    return np.array(out, np.int64)
