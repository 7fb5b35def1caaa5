"""Suffix arrays by linear grouping of Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``codes`` (whole numbers above 0) in sorted order.

    Suffixes are first grouped by their longest Lyndon prefix.  Groups are
    taken from the largest down: each member points to the nearest suffix
    before it in a smaller group, whose own prefix then grows by the group's,
    so it moves to a new group just above its old one (further up the more
    members point to it).  In the end the groups are in order, and a second
    pass emits each group's members in the order in which the suffixes after
    their prefixes were emitted.  Nothing is renamed or sorted recursively.
    """
    n = len(codes) + 1
    text = np.append(codes, 0)
    order = np.argsort(text, kind="stable")
    fresh = np.append(True, np.diff(text[order]) != 0)
    heads = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    group, place = np.empty(n, np.int64), np.empty(n, np.int64)
    group[order], place[order] = heads, np.arange(n)
    # A group is a stretch of ``rows`` and is named by where it starts.
    rows, group, place = order.tolist(), group.tolist(), place.tolist()
    size = np.bincount(heads, minlength=n).tolist()
    smaller = [-1] * n

    top = n
    while top > 0:
        own = group[rows[top - 1]]
        members = rows[own:top]
        if len(members) > 1:
            members.sort()
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= own:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        top = own
        if len(pointed) == len(members):
            levels = [list(pointed)]
        else:
            levels = [[j for j, times in pointed.items() if times == t] for t in sorted(set(pointed.values()), reverse=True)]
        for level in levels:
            moved: dict[int, int] = {}
            for j in level:
                old = group[j]
                if size[old] == 1:
                    continue
                moved[old] = k = moved.get(old, 0) + 1
                end, here = old + size[old] - k, place[j]
                other = rows[end]
                rows[here], rows[end], place[other], place[j] = other, j, here, end
            for old, k in moved.items():
                if k < size[old]:
                    size[old] -= k
                    new = old + size[old]
                    size[new] = k
                    for j in rows[new : new + k]:
                        group[j] = new

    free = list(range(n))
    placed = bytearray(n)
    placed[n - 1] = 1
    rows[0] = n - 1
    for r in range(n):
        j = rows[r] - 1
        while j >= 0 and not placed[j]:
            own = group[j]
            rows[free[own]] = j
            free[own] += 1
            placed[j] = 1
            j = smaller[j]
    return np.array(rows[1:], np.int64)
