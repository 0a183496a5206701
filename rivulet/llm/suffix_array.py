"""Linear-time suffix sorting by Lyndon groups.

First, suffixes are grouped by their longest Lyndon prefix. Groups are finished in
descending order; each finished group lengthens the prefixes of the suffixes just
before its members, which previous-smaller pointers lead to. Then one ascending pass
puts every suffix next in its group as soon as the suffix behind its prefix has its
place.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """Start positions of all suffixes in ascending order."""
    n = len(text)
    symbols = np.frombuffer(text, np.uint8)
    members = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=256)
    firsts = np.cumsum(counts) - counts
    #: A group is named for its first place in the order, so names compare like prefixes.
    group = firsts[symbols].tolist()
    place = np.empty(n, np.int64)
    place[members] = np.arange(n)
    members, place = members.tolist(), place.tolist()
    size = dict(zip(firsts.tolist(), counts.tolist()))
    smaller = [-1] * n
    end = n
    while end:
        first = group[members[end - 1]]
        _lengthen_prefixes(members[first:end], first, members, place, group, size, smaller)
        end = first
    return _ordered(n, group, smaller)


def _lengthen_prefixes(finished: list[int], first: int, members: list[int], place: list[int], group: list[int], size: dict[int, int], smaller: list[int]) -> None:
    """Move the suffixes before a finished group's members into groups of their longer prefixes."""
    times: dict[int, int] = {}
    finished.sort()
    for i in finished:
        before = i - 1
        while before >= 0 and group[before] >= first:
            before = smaller[before]
        smaller[i] = before
        if before >= 0:
            times[before] = times.get(before, 0) + 1
    if len(finished) == 1:  # at most one suffix to move, to the end of its group
        for i in times:
            old = group[i]
            last = old + size[old] - 1
            if last > old:
                other, at = members[last], place[i]
                members[last], members[at] = i, other
                place[i], place[other] = last, at
                size[old] -= 1
                size[last] = 1
                group[i] = last
        return
    by_count: dict[int, list[int]] = {}
    if len(times) == len(finished):  # each follows once
        by_count[1] = list(times)
    else:
        for i, count in times.items():
            by_count.setdefault(count, []).append(i)
    # Prefixes that the group's string follows more often are larger: they leave first, to the far end.
    for count in sorted(by_count, reverse=True):
        moved: dict[int, int] = {}
        for i in by_count[count]:
            old = group[i]
            taken = moved[old] = moved.get(old, 0) + 1
            last = old + size[old] - taken
            other, at = members[last], place[i]
            members[last], members[at] = i, other
            place[i], place[other] = last, at
        for old, taken in moved.items():
            size[old] -= taken
            if size[old]:
                size[old + size[old]] = taken
            else:
                size[old] = taken
        for i in by_count[count]:
            old = group[i]
            if size[old] != moved[old] or place[i] >= old + size[old]:
                group[i] = old + size[old]


def _ordered(n: int, group: list[int], smaller: list[int]) -> np.ndarray:
    """The order within the groups, from the smallest suffix up."""
    order = [0] * n
    free = list(range(n))
    placed = bytearray(n)
    suffix, least = n, 0
    for at in range(-1, n):
        if at >= 0:
            suffix = order[at]
            least = group[suffix]
        i = suffix - 1
        while i >= 0 and not placed[i]:
            own = group[i]
            if own < least:
                break
            order[free[own]] = i
            free[own] += 1
            placed[i] = 1
            i = smaller[i]
    return np.array(order, np.int64)
