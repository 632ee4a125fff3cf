"""Comparison of two short sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator

import numpy as np


def common_subsequence(a: list, b: list) -> list[tuple[int, int]]:
    """Positions in both of a longest common subsequence, where an item's nth copy matches the other's nth."""
    def numbered(items: list) -> Iterator[tuple[Hashable, int]]:
        seen: Counter = Counter()
        for x in items:
            seen[x] += 1
            yield x, seen[x]

    where = {key: j for j, key in enumerate(numbered(b))}
    pairs = [(i, where[key]) for i, key in enumerate(numbered(a)) if key in where]
    ends: list[int] = []  # for each length, the least end in b, and the pair that it is
    last: list[int] = []
    before = []
    for k, (_, j) in enumerate(pairs):
        n = bisect_left(ends, j)
        before.append(last[n - 1] if n else -1)
        ends[n : n + 1], last[n : n + 1] = [j], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _numbered(x: np.ndarray) -> np.ndarray:
    """Each number together with how many equal ones come before it."""
    order, every = np.argsort(x, kind="stable"), np.arange(len(x))
    new = np.diff(x[order].astype(np.int64), prepend=-1) != 0
    out = np.empty(len(x), np.int64)
    out[order] = x[order].astype(np.int64) << 32 | every - np.maximum.accumulate(np.where(new, every, 0))
    return out


def equal_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An alignment's equal positions: a common subsequence as above, and what is equal next to its members.

    Both hold numbers from 0 to 2**31.
    """
    _, i, j = np.intersect1d(_numbered(a), _numbered(b), assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    ends: list[int] = [-1]  # for each length, the least end in b, and the pair that it is
    last: list[int] = [-1]
    before = []
    for k, y in enumerate(j.tolist()):
        if y > ends[-1]:
            before.append(last[-1])
            ends.append(y), last.append(k)
        else:
            n = bisect_left(ends, y)
            before.append(last[n - 1])
            ends[n], last[n] = y, k
    path, k = [], last[-1]
    while k >= 0:
        path.append(k)
        k = before[k]
    i, j = (np.concatenate(([-1], x[path[::-1]], [len(y)])) for x, y in ((i, a), (j, b)))
    room = np.minimum(np.diff(i), np.diff(j)) - 1
    more = []
    for g in np.flatnonzero(room > 0).tolist():
        n, x, y, to_x, to_y = int(room[g]), int(i[g]) + 1, int(j[g]) + 1, int(i[g + 1]), int(j[g + 1])
        differ = np.flatnonzero(a[x : x + n] != b[y : y + n]) if n > 1 else [0][int(a[x] == b[y]) :]
        ahead = int(differ[0]) if len(differ) else n
        differ = np.flatnonzero(a[to_x - n + ahead : to_x] != b[to_y - n + ahead : to_y]) if n > ahead else ()
        behind = n - ahead - 1 - int(differ[-1]) if len(differ) else n - ahead
        more += [(x + m, y + m) for m in range(ahead)] + [(to_x - m, to_y - m) for m in range(behind, 0, -1)]
    if more:
        x, y = np.array(more).T
        i, j = np.concatenate((i, x)), np.concatenate((j, y))
        order = np.argsort(i)
        i, j = i[order], j[order]
    return i[1:-1], j[1:-1]
