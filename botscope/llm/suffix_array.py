"""Suffix array by linear grouping: suffixes are first grouped by their Lyndon prefix, then put in order.

Groups are taken from the highest to the lowest.  Each suffix of a group points to
the closest earlier suffix in a lower group; the suffixes pointed at grow by the
group's prefix, which splits their own groups.  When all groups are final, one pass
over the sorted suffixes emits the order inside every group by following the same
pointers, so nothing is ever renamed or sorted again.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` (any integers) in ascending order."""
    n = len(text) + 1
    lowest = min(text, default=0) - 1
    text = [*text, lowest]  # an end that is lower than every symbol
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    for at, i in enumerate(order):
        place[i] = at
        group[i] = at if at == 0 or text[order[at - 1]] != text[i] else group[order[at - 1]]
        size[group[i]] += 1

    pointer = [-1] * n
    end = n
    while end > 0:
        top = group[order[end - 1]]
        members = order[top:end] if end - top == 1 else sorted(order[top:end])
        pointed: Counter[int] = Counter()
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= top:
                j = pointer[j]
            pointer[i] = j
            if j >= 0:
                pointed[j] += 1
        by_count: dict[int, list[int]] = {}
        for j, times in pointed.items():
            by_count.setdefault(times, []).append(j)
        for times in sorted(by_count, reverse=True):  # more repeats of the prefix sort higher
            moved = by_count[times]
            for j in moved:  # to the end of its group
                old = group[j]
                size[old] -= 1
                at, to = place[j], old + size[old]
                other = order[to]
                order[at], order[to] = other, j
                place[other], place[j] = at, to
            starts = [group[j] + size[group[j]] for j in moved]
            for j, start in zip(moved, starts, strict=True):
                group[j] = start
            for start in set(starts):
                size[start] = 0
            for start in starts:
                size[start] += 1
        end = top

    free = list(range(n))
    done = [False] * n
    out = [0] * n
    out[0], done[n - 1] = n - 1, True
    for at in range(n):
        i = out[at] - 1
        while i >= 0 and not done[i]:
            g = group[i]
            out[free[g]] = i
            free[g] += 1
            done[i] = True
            i = pointer[i]
    return out[1:]


def longest_repeats(text: list[int], suffixes: list[int]) -> list[int]:
    """For every position, the length of the longest string there that also starts somewhere else."""
    n = len(text)
    before = [-1] * n
    for a, b in zip(suffixes, suffixes[1:], strict=False):
        before[b] = a
    longest, same = [0] * n, 0
    for i in range(n):
        j = before[i]
        if j < 0:
            same = 0
            continue
        most = n - max(i, j)
        while same < most and text[i + same] == text[j + same]:
            same += 1
        if same > longest[i]:
            longest[i] = same
        if same > longest[j]:
            longest[j] = same
        if same:
            same -= 1
    return longest
