"""Suffix sorting within a task: a shallow multikey sort, then blind tries for long common prefixes."""

from __future__ import annotations

import numpy as np

#: Bytes that the shallow sort looks at; suffixes that still agree go to the tries.
SHALLOW = 16


def words_at(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The eight bytes from each start as one big-endian number."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | text[starts + i]
    return out


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``depth`` bytes, and their group numbers.

    Suffixes that agree in ``depth`` bytes share a group.  ``text`` goes on for eight
    bytes at least beyond every suffix's ``depth``.  All open groups move on together:
    the shallow sort splits them by eight bytes at a time.  A blind trie then skips to
    the first byte in which members of a group differ, however far away, and branches
    on that byte alone.
    """
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for at in range(0, min(SHALLOW, depth), 8):
        keys = _cut(words_at(text, starts[order] + at), depth - at)
        again = np.lexsort((keys, group))
        order, group = order[again], _numbered(group[again], keys[again])
    open_rows = _in_company(group)
    at = np.full(len(starts), min(SHALLOW, depth))
    while len(open_rows):
        rows = open_rows
        first = np.flatnonzero(np.r_[True, group[rows][1:] != group[rows][:-1]])
        sizes = np.diff(np.r_[first, len(rows)])
        branch = _first_difference(text, starts[order[rows]], first, sizes, at[rows], depth)
        live = branch < depth
        rows, branch = rows[live], branch[live]
        keys = text[starts[order[rows]] + branch]
        again = np.lexsort((keys, group[rows]))
        order[rows] = order[rows[again]]
        at[rows] = branch + 1
        heads = np.r_[True, group[rows][1:] != group[rows][:-1]] if len(rows) else np.empty(0, bool)
        splits = np.r_[True, keys[again][1:] != keys[again][:-1]] & ~heads if len(rows) else heads
        steps = np.zeros(len(order), np.int64)
        steps[rows[splits]] = 1
        steps[1:] += group[1:] != group[:-1]
        group = np.cumsum(steps)
        alone = _in_company(group)
        open_rows = rows[np.isin(rows, alone, assume_unique=True)]
    return order, group


def _cut(keys: np.ndarray, room: int) -> np.ndarray:
    return keys if room >= 8 else keys >> np.uint64(8 * (8 - room))


def _numbered(group: np.ndarray, keys: np.ndarray) -> np.ndarray:
    new = (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
    return np.cumsum(np.r_[0, new]) if len(group) else group


def _in_company(group: np.ndarray) -> np.ndarray:
    same = group[1:] == group[:-1]
    return np.flatnonzero(np.r_[False, same] | np.r_[same, False]) if len(group) else np.empty(0, np.int64)


def _first_difference(text, starts, first, sizes, at, depth) -> np.ndarray:
    """For each row, the first byte in which any two members of its group differ; ``depth`` if none does."""
    heads = np.repeat(starts[first], sizes)
    found = np.full(len(starts), depth)
    rows = np.arange(len(starts))
    step = at.copy()
    while len(rows):
        differs = words_at(text, starts[rows] + step[rows]) ^ words_at(text, heads[rows] + step[rows])
        hit = differs > 0
        zeros = (63 - np.floor(np.log2(np.maximum(differs >> np.uint64(8), 1).astype(float)))) // 8 - 1
        byte = np.where(differs >> np.uint64(8) > 0, zeros, 7).astype(np.int64)
        found[rows[hit]] = np.minimum(step[rows[hit]] + byte[hit], depth)
        step[rows] += 8
        rows = rows[~hit & (step[rows] < depth)]
    return np.repeat(np.minimum.reduceat(found, first), sizes)
