"""Feature importances and size of random forests whose trees outgrow one machine.

A tree of unlimited depth has about as many nodes as rows, so a forest of them
fits neither the driver nor one task.  Here no tree is ever gathered:

* Features are cut into bins, and rows that share all bins become one cell with
  a count per class.  No tree can tell such rows apart.
* The bootstrap gives every cell a Poisson count per class and tree.
* Nodes with more than ``part`` cells are split from histograms that Spark adds
  up, for all trees at once.  Each smaller node is then finished by one task.

Bootstraps and the features tried at a node follow from hashes, so the result
depends neither on ``part`` nor on how rows are partitioned.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import new_work_dir

BINS = 32
BLOCK_ROWS = 16_384
PART_CELLS = 1 << 20


@dataclass
class ForestSummary:
    """Importances add up to 1, or are all 0 where no tree has a split."""
    importances: list[float]
    num_trees: int
    total_nodes: int


@dataclass
class Top:
    """The first nodes of a tree; the second child follows the first.  A node
    without children is ``closed`` if it stays a leaf, else a task goes on."""
    keys: list[int]
    cells: list[int]
    depth: list[int] = field(default_factory=lambda: [0])
    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [0])
    child: list[int] = field(default_factory=lambda: [-1])
    gain: list[float] = field(default_factory=lambda: [0.0])
    positive: list[bool] = field(default_factory=lambda: [False])
    closed: list[bool] = field(default_factory=lambda: [False])

    def place(self, codes: np.ndarray) -> np.ndarray:
        """The childless node that each cell falls into."""
        feature, cut, child = np.array(self.feature), np.array(self.cut), np.array(self.child)
        node = np.zeros(len(codes), dtype=np.int64)
        moving = np.flatnonzero(child[node] >= 0)
        while len(moving):
            at = node[moving]
            node[moving] = child[at] + (codes[moving, feature[at]] > cut[at])
            moving = moving[child[node[moving]] >= 0]
        return node


def mixed(keys: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def numbered(keys: np.ndarray, n: int) -> np.ndarray:
    """``n`` hashes for every key, one row each."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(keys[:, None] + steps)


def features_tried(keys: np.ndarray, width: int) -> np.ndarray:
    """The square root of ``width`` features, picked for each node by its key."""
    return np.argsort(numbered(keys, width), axis=1)[:, :math.ceil(math.sqrt(width))]


def child_keys(keys: np.ndarray) -> np.ndarray:
    return numbered(mixed(keys), 2).ravel()


def best_cuts(node, code, negatives, positives, totals, smallest: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the largest fall in Gini impurity times rows that a cut of
    this feature gives, and the last bin on its left side."""
    gain, cut = np.zeros(len(totals[0])), np.zeros(len(totals[0]), dtype=np.int64)
    key = node * BINS + code
    order = np.argsort(key)
    key = key[order]
    ends = np.flatnonzero(key[1:] != key[:-1])
    at = key[ends] // BINS
    inside = at == key[ends + 1] // BINS
    ends, at = ends[inside], at[inside]
    if not len(ends):
        return gain, cut
    # Nodes without rows here count as 0 in the sums before each node.
    left, right = [], []
    for counts, total in zip((negatives, positives), totals):
        running = np.cumsum(counts[order])
        here = np.bincount(node, counts, len(total))
        left.append(running[ends] - (np.cumsum(here) - here)[at])
        right.append(total[at] - left[-1])
    n_left, n_right = left[0] + left[1], right[0] + right[1]
    whole = totals[0][at] + totals[1][at]
    fall = ((left[0] ** 2 + left[1] ** 2) / n_left + (right[0] ** 2 + right[1] ** 2) / n_right
            - (totals[0][at] ** 2 + totals[1][at] ** 2) / whole)
    fall[(n_left < smallest) | (n_right < smallest) | (fall <= 1e-12 * whole)] = 0.0
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    most = np.maximum.reduceat(fall, starts)
    first = np.flatnonzero(fall == np.repeat(most, np.diff(np.append(starts, len(at)))))[::-1]
    gain[at[starts]] = most
    cut[at[first]] = key[ends[first]] % BINS  # reversed, so the first of equal cuts stays
    return gain, cut


def grow(codes: np.ndarray, negatives: np.ndarray, positives: np.ndarray, key: int, depth: int,
         max_depth: int, smallest: int) -> tuple[bool, bool, int, np.ndarray]:
    """Grow a node to the end, level by level.  Returns whether it stays a leaf,
    its class, its number of splits and the gain of every feature.

    Leaves with one parent and the same class are merged."""
    width, flat = codes.shape[1], codes.ravel()
    keys, levels = np.array([key], dtype=np.uint64), []
    first, node = np.arange(0, codes.size, width), np.zeros(len(codes), dtype=np.int32)  # each cell's first code
    while len(keys):
        n = len(keys)
        totals = np.bincount(node, negatives, n), np.bincount(node, positives, n)
        gain, feature, cut = np.zeros(n), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        live = np.flatnonzero(((totals[0] > 0) & (totals[1] > 0) & (depth < max_depth))[node])
        first, node, negatives, positives = first[live], node[live], negatives[live], positives[live]
        if len(node):
            for tried in features_tried(keys, width).T:
                better, where = best_cuts(node, flat[first + tried[node]], negatives, positives, totals, smallest)
                wins = better > gain
                gain[wins], feature[wins], cut[wins] = better[wins], tried[wins], where[wins]
        split = gain > 0
        levels.append((split, totals[1] > totals[0], feature, gain))
        live = np.flatnonzero(split[node])
        first, node, negatives, positives = first[live], node[live], negatives[live], positives[live]
        right = flat[first + feature[node]] > cut[node]
        node = (2 * np.cumsum(split, dtype=np.int32) - 2)[node] + right
        keys, depth = child_keys(keys[split]), depth + 1

    splits, gains = 0, np.zeros(width)
    leaf_below = positive_below = np.zeros(0, dtype=bool)
    for split, positive, feature, gain in reversed(levels):
        leaves, classes = leaf_below.reshape(-1, 2), positive_below.reshape(-1, 2)
        kept = split.copy()
        kept[split] = ~(leaves.all(axis=1) & (classes[:, 0] == classes[:, 1]))
        splits += int(kept.sum())
        gains += np.bincount(feature[kept], gain[kept], width)
        leaf_below, positive_below = ~kept, positive
    return bool(leaf_below[0]), bool(positive_below[0]), splits, gains


def bounds(values: np.ndarray) -> np.ndarray:
    """Bounds of at most ``BINS`` bins, midway between neighbouring values.

    Bins hold about equally many values; next to a frequent value, which fills
    several shares, they get narrower instead of fewer."""
    known, counts = np.unique(values, return_counts=True)
    middles = (known[1:] + known[:-1]) / 2
    if len(known) <= BINS:
        return middles
    chosen, share, below = [], len(values) / BINS, np.cumsum(counts)
    for middle, before, after in zip(middles, below, below[1:]):
        target = share * (len(chosen) + 1)
        if abs(before - target) < abs(after - target) and len(chosen) < BINS - 1:
            chosen.append(middle)
    return np.array(chosen)


def cut_points(rows: DataFrame, width: int) -> tuple[int, list[np.ndarray]]:
    """The number of rows and each feature's bounds between bins, from all its
    values where these are few, else from approximate quantiles."""
    x = [F.col("x")[i] for i in range(width)]
    shares = F.expr(f"array({', '.join(f'{i / 2_000}D' for i in range(2_001))})")  # far quicker than a literal each
    found = rows.agg(F.count(F.lit(1)), *[F.approx_count_distinct(v) for v in x],
                     *[F.percentile_approx(v, shares, 10_000) for v in x]).first()
    few = [i for i in range(width) if found[1 + i] <= 2 * BINS]
    values = dict(zip(few, rows.agg(*[F.collect_set(x[i]) for i in few]).first())) if few else {}
    cuts = []
    for i in range(width):
        known = np.unique(values.get(i, []))
        cuts.append(bounds(known if 0 < len(known) <= BINS else np.array(found[1 + width + i])))
    return found[0], cuts


def merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells in order, with the sums of their counts per class."""
    codes = np.ascontiguousarray(codes)
    _, first, cell = np.unique(codes.view(f"S{codes.shape[1]}").ravel(), return_index=True, return_inverse=True)
    sums = [np.bincount(cell, c, len(first)).astype(np.int64) for c in counts.T]
    return codes[first], np.column_stack(sums)


def stored_cells(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of cells: their codes, feature by feature, and rows per class."""
    total, cuts = cut_points(rows, width)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            positive = batch.column(1).to_numpy(zero_copy_only=False)
            codes = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T)]).astype(np.uint8)
            codes, counts = merged(codes, np.column_stack([~positive, positive]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.tobytes() for c in codes], pa.binary()), *map(pa.array, counts.T)],
                names=["codes", "negatives", "positives"])

    def pack(table: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(-1, width)
        codes, counts = merged(codes, np.column_stack([table["negatives"].to_numpy(), table["positives"].to_numpy()]))
        return pa.table({"cells": [len(codes)], "codes": [codes.T.tobytes()], "counts": [counts.T.tobytes()]},
                        schema=pa.schema([("cells", pa.int64()), ("codes", pa.binary()), ("counts", pa.binary())]))

    path = new_work_dir(rows.sparkSession, "forest")
    block = F.pmod(F.xxhash64("codes"), F.lit(total // BLOCK_ROWS + 1))
    (rows.mapInArrow(bins, "codes binary, negatives long, positives long").withColumn("block", block)
     .groupBy("block").applyInArrow(pack, "cells long, codes binary, counts binary").write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def bootstraps(batch: pa.RecordBatch, width: int, seed: int, tops: list[Top]):
    """For every block and tree: the tree, the cells drawn, where they fall and
    how often each class was drawn."""
    for codes, counts in zip(batch.column("codes").to_pylist(), batch.column("counts").to_pylist()):
        block = zlib.crc32(codes)
        cells = np.ascontiguousarray(np.frombuffer(codes, np.uint8).reshape(width, -1).T)
        rows = np.frombuffer(counts, np.int64).reshape(2, -1)
        for tree, top in enumerate(tops):
            drawn = np.random.default_rng([seed, tree, block]).poisson(rows)
            some = drawn.any(axis=0)
            yield tree, cells[some], top.place(cells[some]), drawn[:, some]


def split_large(blocks: DataFrame, width: int, seed: int, tops: list[Top], part: int, max_depth: int,
                smallest: int) -> None:
    """Split nodes of more than ``part`` cells until none is left."""
    tried = math.ceil(math.sqrt(width))
    while True:
        large = [[i for i, n in enumerate(t.cells) if n > part and t.child[i] < 0 and not t.closed[i]] for t in tops]
        if not any(large):
            return
        picks = [features_tried(np.array([t.keys[i] for i in nodes], dtype=np.uint64), width) for t, nodes in zip(tops, large)]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((3, tried, len(nodes) * BINS)) for nodes in large]
            for batch in batches:
                for tree, cells, node, drawn in bootstraps(batch, width, seed, tops):
                    if not large[tree]:
                        continue
                    at = np.minimum(np.searchsorted(large[tree], node), len(large[tree]) - 1)
                    held = np.array(large[tree])[at] == node
                    at, cells, drawn = at[held], cells[held], drawn[:, held]
                    for slot, features in enumerate(picks[tree].T):
                        key = at * BINS + cells[np.arange(len(at)), features[at]]
                        for kind, weights in enumerate((*drawn, np.ones(len(at)))):
                            sums[tree][kind, slot] += np.bincount(key, weights, len(large[tree]) * BINS)
            held = [tree for tree, nodes in enumerate(large) if nodes]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array([sums[t].tobytes() for t in held], pa.binary())],
                                             names=["tree", "sums"])

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(s.as_py()) for s in table["sums"])
            return pa.table({"tree": table["tree"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

        for row in blocks.mapInArrow(count, "tree int, sums binary").groupBy("tree").applyInArrow(
                add, "tree int, sums binary").collect():
            top, nodes = tops[row.tree], large[row.tree]
            sums = np.frombuffer(row.sums).reshape(3, tried, len(nodes), BINS)
            totals = sums[0, 0].sum(axis=1), sums[1, 0].sum(axis=1)
            at, code = (a.ravel() for a in np.indices((len(nodes), BINS)))
            gain, slots, cut = np.zeros(len(nodes)), np.zeros(len(nodes), dtype=int), np.zeros(len(nodes), dtype=int)
            for slot in range(tried):
                filled = sums[2, slot].ravel() > 0
                better, where = best_cuts(at[filled], code[filled], sums[0, slot].ravel()[filled],
                                          sums[1, slot].ravel()[filled], totals, smallest)
                wins = better > gain
                gain[wins], slots[wins], cut[wins] = better[wins], slot, where[wins]
            for i, node in enumerate(nodes):
                top.positive[node] = bool(totals[1][i] > totals[0][i])
                if gain[i] <= 0 or top.depth[node] >= max_depth:
                    top.closed[node] = True
                    continue
                top.feature[node], top.cut[node] = int(picks[row.tree][i, slots[i]]), int(cut[i])
                top.gain[node], top.child[node] = float(gain[i]), len(top.keys)
                left = int(sums[2, slots[i], i, :cut[i] + 1].sum())
                top.cells += [left, int(sums[2, slots[i], i].sum()) - left]
                top.keys += child_keys(np.array([top.keys[node]], dtype=np.uint64)).tolist()
                top.depth += [top.depth[node] + 1] * 2
                for values, new in ((top.feature, 0), (top.cut, 0), (top.child, -1), (top.gain, 0.0),
                                    (top.positive, False), (top.closed, False)):
                    values += [new] * 2


def summarize_forest(df: DataFrame, features: str, label: str, num_trees: int = 100, max_depth: int = 30,
                     smallest: int = 1, seed: int = 42, part: int = PART_CELLS) -> ForestSummary:
    """Grow a forest of bootstrapped Gini trees, which try the square root of the
    features at each split, on all rows of a vector column and a 0/1 label."""
    rows = df.select(vector_to_array(features).alias("x"), (F.col(label) == 1).alias("positive"))
    one = rows.first()
    if one is None:
        raise ValueError("No rows to grow a forest on")
    width = len(one.x)
    blocks = stored_cells(rows, width)
    cells = blocks.agg(F.sum("cells")).first()[0]
    blocks = blocks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    roots = numbered(np.array([seed], dtype=np.uint64), num_trees)[0].tolist()
    tops = [Top([key], [cells]) for key in roots]
    split_large(blocks, width, seed, tops, part, max_depth, smallest)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, codes, node, drawn in bootstraps(batch, width, seed, tops):
                order = np.argsort(node, kind="stable")
                nodes, starts = np.unique(node[order], return_index=True)
                parts = [(n, p) for n, p in zip(nodes.tolist(), np.split(order, starts[1:])) if not tops[tree].closed[n]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(parts), pa.int32()), pa.array([n for n, _ in parts], pa.int32()),
                     pa.array([codes[p].T.tobytes() for _, p in parts], pa.binary()),
                     pa.array([drawn[:, p].astype(np.int32).tobytes() for _, p in parts], pa.binary())],
                    names=["tree", "node", "codes", "drawn"])

    def finish(table: pa.Table) -> pa.Table:
        tree, node = table["tree"][0].as_py(), table["node"][0].as_py()
        codes = np.hstack([np.frombuffer(c.as_py(), np.uint8).reshape(width, -1) for c in table["codes"]]).T
        drawn = np.hstack([np.frombuffer(c.as_py(), np.int32).reshape(2, -1) for c in table["drawn"]]).astype(float)
        leaf, positive, splits, gains = grow(np.ascontiguousarray(codes), *drawn, tops[tree].keys[node],
                                             tops[tree].depth[node], max_depth, smallest)
        return pa.table({"tree": table["tree"][:1], "node": table["node"][:1], "leaf": [leaf], "positive": [positive],
                         "splits": [splits], "gains": [gains.tolist()]})

    grown = blocks.mapInArrow(scatter, "tree int, node int, codes binary, drawn binary").groupBy("tree", "node").applyInArrow(
        finish, "tree int, node int, leaf boolean, positive boolean, splits long, gains array<double>").collect()
    parts = {(r.tree, r.node): r for r in grown}
    importances, total_nodes = np.zeros(width), 0
    for tree, top in enumerate(tops):
        leaf, positive, splits, gains = [True] * len(top.keys), list(top.positive), 0, np.zeros(width)
        for node in reversed(range(len(top.keys))):
            child = top.child[node]
            if child >= 0:
                leaf[node] = leaf[child] and leaf[child + 1] and positive[child] == positive[child + 1]
                if not leaf[node]:
                    splits += 1
                    gains[top.feature[node]] += top.gain[node]
            elif (tree, node) in parts:
                part_of = parts[tree, node]
                leaf[node], positive[node] = part_of.leaf, part_of.positive
                splits += part_of.splits
                gains += np.array(part_of.gains)
        total_nodes += 2 * splits + 1
        importances += gains / (gains.sum() or 1.0)
    return ForestSummary((importances / (importances.sum() or 1.0)).tolist(), num_trees, total_nodes)
