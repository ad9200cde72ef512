"""Suffix arrays in linear grouping steps.

A suffix's Lyndon prefix ends where the next smaller suffix starts. Suffixes
are first grouped by it: groups start out as equal first letters, and are taken
from the largest down. Each group extends the prefixes right before it, found
by pointers to the previous smaller suffix, and moves those suffixes into
groups of their own. The groups then give the order of all suffixes, one after
the other; nothing is sorted or renamed again.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size, smaller = [0] * n, [0] * n, [0] * n, [-1] * n  # a group's name is where it starts
    first = 0
    for k, s in enumerate(order):
        if text[s] != text[order[first]]:
            first = k
        place[s], group[s] = k, first
        size[first] += 1

    end = n
    while end:
        first = group[order[end - 1]]
        extended: dict[int, int] = {}
        for s in sorted(order[first:end]):
            before = s - 1
            while before >= 0 and group[before] >= first:
                before = smaller[before]
            smaller[s] = before
            if before >= 0:
                extended[before] = extended.get(before, 0) + 1
        # A prefix extended more often is larger, and any extended one is larger than the rest of its group.
        together: dict[tuple[int, int], list[int]] = {}
        for s, times in extended.items():
            together.setdefault((times, group[s]), []).append(s)
        for (_, old), members in sorted(together.items(), reverse=True):
            new = old + size[old]
            for s in members:
                new -= 1
                other, at = order[new], place[s]
                order[at], place[other], order[new], place[s] = other, at, s, new
            size[old] -= len(members)
            size[new] = len(members)
            for s in members:
                group[s] = new
        end = first

    result, free, placed = [-1] * n, list(range(n)), [False] * n

    def put(s: int) -> None:
        """Place the suffixes whose next smaller one starts right after ``s``."""
        while s >= 0 and not placed[s]:
            result[free[group[s]]] = s
            free[group[s]] += 1
            placed[s] = True
            s = smaller[s]

    put(n - 1)
    for k in range(n):
        put(result[k] - 1)
    return result
