"""Linear suffix-array construction by grouping.

Suffixes are grouped by their Lyndon prefix.  Groups are visited from the
highest down, and each suffix of a group lifts the nearest smaller suffix
before it into a higher group of its own.  One more pass from the lowest suffix
up then gives the order inside every group, without naming groups anew and
sorting again.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in ascending order.

    ``text`` holds numbers from 0 up and must end with its only 0.
    """
    group, smaller = _groups(text)
    return _order(group, smaller)


def _groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Each suffix's group, named by the group's first rank, and the nearest smaller suffix before it."""
    n = len(text)
    by_symbol = np.argsort(text, kind="stable")
    symbols = text[by_symbol]
    first = np.searchsorted(symbols, symbols)
    group_of = np.empty(n, np.int64)
    group_of[by_symbol] = first
    ranks_of = np.empty(n, np.int64)
    ranks_of[by_symbol] = np.arange(n)
    at, rank, group = by_symbol.tolist(), ranks_of.tolist(), group_of.tolist()
    end = np.searchsorted(symbols, symbols, side="right").tolist()  # valid at the first rank of a group
    smaller = [-1] * n
    top = n
    while top:
        start = group[at[top - 1]]
        if top - start == 1:
            i = at[start]
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                old = group[j]
                last = end[old] - 1
                if last > old:  # lift j to the end of its group, as a group of its own
                    other, place = at[last], rank[j]
                    at[place], rank[other], at[last], rank[j] = other, place, j, last
                    group[j], end[last], end[old] = last, last + 1, last
        else:
            lifts: Counter[int] = Counter()
            for i in sorted(at[start:top]):
                j = i - 1
                while j >= 0 and group[j] >= start:
                    j = smaller[j]
                smaller[i] = j
                if j >= 0:
                    lifts[j] += 1
            levels: dict[int, dict[int, list[int]]] = {}
            for j, times in lifts.items():
                levels.setdefault(group[j], {}).setdefault(times, []).append(j)
            for old, by_times in levels.items():
                stop = end[old]
                for times in sorted(by_times, reverse=True):  # followed more often: higher
                    last = stop
                    for j in by_times[times]:
                        last -= 1
                        other, place = at[last], rank[j]
                        at[place], rank[other], at[last], rank[j] = other, place, j, last
                    for j in by_times[times]:
                        group[j] = last
                    end[last] = stop
                    stop = last
                if stop > old:
                    end[old] = stop
        top = start
    return group, smaller


def _order(group: list[int], smaller: list[int]) -> np.ndarray:
    """Place each suffix behind the smaller ones of its group."""
    n = len(group)
    out, free = [-1] * n, list(range(n))  # free: the next rank of the group that starts there
    placed = bytearray(n)
    out[0] = n - 1
    placed[n - 1] = 1
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
    return np.array(out)
