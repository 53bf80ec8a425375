"""A hierarchical index of 64-bit fingerprints in Gray order.

Sorted by Gray rank, neighbours differ in few bits.  Eight neighbours form a
node that keeps the bits they share (a mask and a value); eight nodes form an
upper node, which takes over what they share, so that each bit is compared
once on the way down.  Differences add up along the way, and a whole group is
left as soon as they exceed the limit.

All steps work on whole arrays: a level of the index, and all searches at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8

#: Open (fingerprint, node) comparisons held at once.
FRONT = 1 << 21


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the order of the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass
class Level:
    """Nodes of one level; their children are a range of the level below."""

    value: np.ndarray
    shared: np.ndarray    # bits that everything below has in common
    own: np.ndarray       # those of them that the parent does not hold
    first: np.ndarray     # first child
    size: np.ndarray      # number of children
    last: np.ndarray      # last fingerprint below
    group: np.ndarray


class GrayIndex:
    """Index of ``values``, sorted by ``groups`` and Gray rank; only members of a group are compared."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        n = len(values)
        every = np.full(n, ~np.uint64(0))
        self.levels = [Level(values, every, every.copy(), np.arange(n), np.ones(n, np.int64), np.arange(n), groups)]
        while len(self.levels[-1].value) > len(np.unique(groups)):
            self._add_level()
        top = self.levels[-1]
        self.root = np.searchsorted(top.group, groups) if n else np.empty(0, np.int64)

    def _add_level(self) -> None:
        below = self.levels[-1]
        n = len(below.value)
        begins = np.flatnonzero(np.r_[True, below.group[1:] != below.group[:-1]])
        place = np.arange(n) - np.repeat(begins, np.diff(np.r_[begins, n]))
        first = np.flatnonzero(place % FANOUT == 0)
        size = np.diff(np.r_[first, n])
        value = below.value[first]
        differs = np.bitwise_or.reduceat(below.value ^ np.repeat(value, size), first)
        shared = np.bitwise_and.reduceat(below.shared, first) & ~differs
        below.own = below.shared & ~np.repeat(shared, size)
        self.levels.append(Level(value, shared, shared.copy(), first, size, below.last[first + size - 1],
                                 below.group[first]))

    def links(self, limit: int):
        """Yield arrays (i, j), i < j, of all members of a group that differ in ``limit`` bits or fewer."""
        values, top = self.levels[0].value, len(self.levels) - 1
        stack = [(top, np.arange(len(values)), self.root, np.zeros(len(values), np.uint8))]
        while stack:
            level, query, node, differs = stack.pop()
            if len(query) > FRONT // FANOUT and len(query) > 1:
                half = len(query) // 2
                stack += [(level, query[s], node[s], differs[s]) for s in (slice(half), slice(half, None))]
                continue
            if level == 0:
                if len(query):
                    yield query, node
                continue
            at, below = self.levels[level], self.levels[level - 1]
            size = at.size[node]
            ends = np.cumsum(size)
            child = np.repeat(at.first[node] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
            query, differs = np.repeat(query, size), np.repeat(differs, size)
            differs = differs + np.bitwise_count((values[query] ^ below.value[child]) & below.own[child])
            open_ = (differs <= limit) & (below.last[child] > query)
            stack.append((level - 1, query[open_], child[open_], differs[open_]))


def spanning_links(values: np.ndarray, groups: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect all members of a group within ``limit`` bits, directly or in steps, by fewer links than members."""
    order = np.lexsort((gray_rank(values), groups))
    index = GrayIndex(values[order], groups[order])
    parent = np.arange(len(values))
    for i, j in index.links(limit):
        while True:
            a, b = parent[i], parent[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            parent[np.maximum(a, b)] = np.minimum(a, b)
            while (parent[parent] != parent).any():
                parent = parent[parent]
    linked = np.flatnonzero(parent != np.arange(len(values)))
    return index.levels[0].value[linked], index.levels[0].value[parent[linked]]
