"""Deep-shallow sorting of suffixes up to a fixed depth.

A shallow sort compares the first bytes eight at a time, as a multikey
quicksort does with single letters.  What still ties has a long common prefix.
Those groups go into blind tries: a member is compared with the group's first
one only, and only the byte where it leaves that path is kept to tell branches
apart.  All groups take each step together.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def numbered(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``columns`` and, in that order, the number of their group of equals."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order][1:] != column[order][:-1]
    return order, np.cumsum(new)


def suffix_groups(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """A number per suffix; suffixes of ``text`` have the same one if their first
    ``depth`` bytes are equal.  Each start has ``depth`` bytes after it."""
    group = np.zeros(len(starts), np.int64)
    if not len(starts):
        return group
    words = [
        np.lib.stride_tricks.sliding_window_view(text, 8)[starts + i].copy().view(">u8").ravel().astype(np.uint64)
        for i in range(0, SHALLOW, 8)
    ]
    order, number = numbered(*words)
    group[order] = number
    next_group = int(number[-1]) + 1
    views = np.lib.stride_tricks.sliding_window_view(text, depth - SHALLOW)
    active = order
    while True:
        # only groups of two or more need another look
        held = group[active]
        new = np.append(True, held[1:] != held[:-1])
        size = np.diff(np.append(np.flatnonzero(new), len(held)))
        active, held = active[np.repeat(size > 1, size)], held[np.repeat(size > 1, size)]
        if not len(active):
            return group
        first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
        path = np.repeat(active[first], np.diff(np.append(first, len(held))))
        leaves = np.full(len(active), depth, np.int64)
        for part in range(0, len(active), 1 << 18):
            rows = slice(part, part + (1 << 18))
            differ = views[starts[active[rows]] + SHALLOW] != views[starts[path[rows]] + SHALLOW]
            leaves[rows] = np.where(differ.any(1), differ.argmax(1) + SHALLOW, depth)
        # those that never leave the first member's path equal it and are done
        away = leaves < depth
        active, held, leaves = active[away], held[away], leaves[away]
        if not len(active):
            return group
        order, number = numbered(held, leaves, text[starts[active] + leaves])
        active = active[order]
        group[active] = number + next_group
        next_group += int(number[-1]) + 1
