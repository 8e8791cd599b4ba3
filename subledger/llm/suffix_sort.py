"""Sorting suffixes by their first bytes, compared through prefix hashes."""

from __future__ import annotations

import numpy as np

from subledger.llm.hashing import PrefixHash


def common_prefix(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """How many of the first ``depth`` bytes the suffixes ``a`` and ``b`` share, by binary search over hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), depth)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.between(a, a + middle) == hashes.between(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _before(data: np.ndarray, hashes: PrefixHash, a: np.ndarray, b: np.ndarray, depth: int, ties: np.ndarray) -> np.ndarray:
    """Whether suffix ``a`` sorts before ``b``; equal ones as ``ties`` says."""
    shared = common_prefix(hashes, a, b, depth)
    differ = shared < depth
    at = np.minimum(shared, depth - 1)
    return np.where(differ, data[a + at] < data[b + at], ties)


def sort_suffixes(data: np.ndarray, hashes: PrefixHash, suffixes: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """Order of ``suffixes`` by group and then by their first ``depth`` bytes, which must lie within ``data``.

    ``group`` ascends. A mergesort from the bottom up works on all groups at once: each element finds its
    place in the neighbouring run by binary search, and groups drop out when one run holds them all.
    """
    order = np.arange(len(suffixes))
    first = np.searchsorted(group, group, side="left")
    size = np.searchsorted(group, group, side="right") - first
    width = 1
    while True:
        at = np.flatnonzero(size > width)
        if not len(at):
            return order
        own = at - first[at]  # place in the group
        run = own // width * width
        left = run // width % 2 == 0
        other = np.where(left, run + width, run - width)
        base = np.minimum(other, size[at]) + first[at]
        low, high = np.zeros(len(at), np.int64), np.minimum(other + width, size[at]) + first[at] - base
        while (todo := np.flatnonzero(low < high)).size:
            middle = (low[todo] + high[todo]) // 2
            # Of equal suffixes those in the left run come first.
            smaller = _before(data, hashes, suffixes[order[base[todo] + middle]], suffixes[order[at[todo]]], depth, ~left[todo])
            low[todo] = np.where(smaller, middle + 1, low[todo])
            high[todo] = np.where(smaller, high[todo], middle)
        merged = order.copy()
        merged[first[at] + np.where(left, run, other) + (own - run) + low] = order[at]
        order, width = merged, 2 * width


def equal_to_previous(data: np.ndarray, hashes: PrefixHash, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Of sorted suffixes, those whose first ``depth`` bytes equal their predecessor's; confirmed byte by byte."""
    same = np.zeros(len(suffixes), bool)
    if len(suffixes) > 1:
        same[1:] = common_prefix(hashes, suffixes[1:], suffixes[:-1], depth) == depth
    for k in range(depth):
        pairs = np.flatnonzero(same)
        same[pairs[data[suffixes[pairs] + k] != data[suffixes[pairs - 1] + k]]] = False
    return same


def equal_strings(data: np.ndarray, start: np.ndarray, size: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal strings of ``data``: the index of one string of each group, and the group of each string.

    Equal strings have equal ``key``; strings with equal keys are confirmed byte by byte, and part if they differ.
    """
    _, first, group = np.unique(key, return_index=True, return_inverse=True)
    pending = np.flatnonzero(first[group] != np.arange(len(key)))
    while len(pending):
        one = first[group[pending]]
        same = size[pending] == size[one]
        for k in range(int(size[pending].max())):
            at = np.flatnonzero(same & (size[pending] > k))
            same[at] = data[start[pending[at]] + k] == data[start[one[at]] + k]
        # Those unlike the first string of their group form a new one, and are compared with its first.
        pending = pending[~same]
        _, new, which = np.unique(group[pending], return_index=True, return_inverse=True)
        group[pending] = len(first) + which
        first = np.r_[first, pending[new]]
        pending = np.delete(pending, new)
    return first, group
