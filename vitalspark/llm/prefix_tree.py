"""Joining sets of n-grams with a prefix tree.

The sets' common n-grams are put in one order, the commonest first, and the
sets form a tree: those that begin alike share a path.  All sets probe the tree
together.  Along a path a probe's overlap is counted once for all sets below,
and a subtree is left out for the probes that cannot reach the overlap they
need with what remains of them and of the sets below.
"""

from __future__ import annotations

import numpy as np

# Sets below a node that are compared one by one rather than split further.
LEAF_SETS = 12


def needed(total: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of two sets with ``total`` members together whose
    Jaccard similarity reaches ``percent``."""
    return -(-percent * total // (100 + percent))


class PrefixTree:
    def __init__(self, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> None:
        """``sets`` hold distinct numbers.  Where there are two ``sides``, only
        sets of different sides are joined."""
        self.percent, n = percent, len(sets)
        lengths = np.array([len(s) for s in sets], dtype=np.int64)
        _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        width = int((counts > 1).sum())  # an n-gram of one set only adds to its length
        owner = np.repeat(np.arange(n), lengths)
        held = np.zeros((n, width), dtype=bool)
        places = rank[token]
        held[owner[places < width], places[places < width]] = True
        packed = np.packbits(held, axis=1)
        self.ids = np.array(sorted(range(n), key=lambda i: np.flatnonzero(held[i]).astype(">u4").tobytes()))
        self.held, self.bits, self.sizes = held[self.ids], packed[self.ids], lengths[self.ids]
        self.paths = [np.flatnonzero(row) for row in self.held]
        self.two_sided, self.sides = len(set(sides.tolist())) > 1, np.asarray(sides)[self.ids]
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self) -> list[tuple[int, int]]:
        """Links that connect all sets which are linked directly or through
        others; sets that are connected already are not compared again."""
        probes = np.arange(len(self.ids))
        self.visit(0, len(self.ids), 0, probes, np.zeros(len(probes), dtype=np.int64))
        return self.links

    def visit(self, first: int, end: int, depth: int, probes: np.ndarray, overlap: np.ndarray) -> None:
        """Join the sets from ``first`` to ``end``, which agree up to ``depth``,
        with the probes that come after ``first``."""
        if end - first <= LEAF_SETS:
            for place in range(first, end):
                self.compare(place, probes[probes > place])
            return
        low, high = self.paths[first], self.paths[end - 1]
        shared = min(len(low), len(high))
        differs = np.flatnonzero(low[depth:shared] != high[depth:shared])
        fork = depth + int(differs[0]) if len(differs) else shared
        if fork > depth:
            path = low[depth:fork]
            overlap = overlap + self.held[np.ix_(probes, path)].sum(axis=1)
            left = self.held[probes, path[-1] + 1:].sum(axis=1)
            below = max(len(p) for p in self.paths[first:end]) - fork
            least = needed(self.sizes[probes] + self.sizes[first:end].min(), self.percent)
            alive = overlap + np.minimum(left, below) >= least
            probes, overlap = probes[alive], overlap[alive]
        if not len(probes) or probes[-1] <= first:
            return
        tokens = np.array([p[fork] if len(p) > fork else -1 for p in self.paths[first:end]])
        starts = first + np.flatnonzero(np.diff(tokens, prepend=-2))
        if len(starts) == 1:  # equal paths to their ends
            for place in range(first, end):
                self.compare(place, probes[probes > place])
            return
        for begin, stop in zip(starts.tolist(), [*starts[1:].tolist(), end]):
            after = probes > begin
            self.visit(begin, stop, fork, probes[after], overlap[after])

    def compare(self, place: int, others: np.ndarray) -> None:
        """Link a set with those of ``others`` that are similar enough."""
        others = others[self.root[others] != self.root[place]]
        if self.two_sided:
            others = others[self.sides[others] != self.sides[place]]
        if not len(others):
            return
        both = np.bitwise_count(self.bits[others] & self.bits[place]).sum(axis=1, dtype=np.int64)
        for other in others[both >= needed(self.sizes[others] + self.sizes[place], self.percent)].tolist():
            if self.root[other] != self.root[place]:
                self.root[self.root == self.root[other]] = self.root[place]
                self.links.append((int(self.ids[place]), int(self.ids[other])))
