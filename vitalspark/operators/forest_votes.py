"""Confusion counts of many fitted random forests in one pass over the rows.

A tree cuts each feature at a few thresholds, so a row is known by the bin that
each of its features falls into, and every leaf is a box of such bins.  For each
bin a bit mask names the leaves whose box holds it.  The masks of all features
have one leaf in common, which is where the row ends.  NumPy finds it for a batch
of rows at once, without walking down the tree row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import new_work_dir

WORD = 64
MOST_LEAVES = 15 * WORD  # a power of two for each fits a double
BATCH_ROWS = 8_192


def nodes_of(forest, spark) -> dict[str, np.ndarray]:
    """The nodes of a fitted forest, tree by tree, as arrays."""
    path = new_work_dir(spark, "forest_nodes")
    forest.write().save(path)
    node = F.col("nodeData")
    table = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        node["split"]["featureIndex"].alias("feature"),
        F.coalesce(F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"),
        *[F.coalesce(F.get(node["impurityStats"], F.lit(value)), F.lit(0.0)).alias(name)
          for value, name in enumerate(("negatives", "positives"))]).toArrow()
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    order = np.lexsort((nodes["id"], nodes["tree"]))
    return {name: values[order] for name, values in nodes.items()}


def leaves_of(nodes: dict[str, np.ndarray], cuts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every tree its leaves: first and last bin of each feature, and the
    share of each class."""
    starts = np.flatnonzero(nodes["id"] == 0)
    first = np.repeat(starts, np.diff(np.append(starts, len(nodes["id"]))))
    low = np.zeros((len(first), len(cuts)), dtype=np.int16)
    high = np.tile(np.array([len(c) for c in cuts], dtype=np.int16), (len(first), 1))
    at = starts[nodes["left"][starts] >= 0]
    while len(at):
        feature, left, right = nodes["feature"][at], first[at] + nodes["left"][at], first[at] + nodes["right"][at]
        for child in (left, right):
            low[child], high[child] = low[at], high[at]
        for f in np.unique(feature):
            here = feature == f
            cut = np.searchsorted(cuts[f], nodes["threshold"][at[here]])
            high[left[here], f], low[right[here], f] = cut, cut + 1
        at = np.concatenate([left, right])
        at = at[nodes["left"][at] >= 0]
    counts = np.column_stack([nodes["negatives"], nodes["positives"]])
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-300)
    leaf = nodes["left"] < 0
    return [(low[s:e][leaf[s:e]], high[s:e][leaf[s:e]], shares[s:e][leaf[s:e]])
            for s, e in zip(starts, np.append(starts[1:], len(first)))]


def masks_of(low: np.ndarray, high: np.ndarray, shares: np.ndarray, bins: list[int]) -> Iterator[tuple]:
    """Parts of a tree: for each word of leaves the masks of every feature's bins,
    and the share of each class by the exponent of a leaf's power of two."""
    for start in range(0, len(low), MOST_LEAVES):
        part = slice(start, start + MOST_LEAVES)
        words = -(-len(low[part]) // WORD)
        masks = []
        for f, n in enumerate(bins):
            bin_ = np.arange(n)[:, None]
            held = np.zeros((n, words * WORD), dtype=bool)
            held[:, :len(low[part])] = (low[part, f] <= bin_) & (bin_ <= high[part, f])
            masks.append(np.ascontiguousarray(np.packbits(held, axis=1, bitorder="little").view("<u8").T))
        found = np.zeros((2, 2048))
        found[:, 1023:1023 + len(low[part])] = shares[part].T
        yield [[m[w] for m in masks] for w in range(words)], found


def votes(tree_parts: list[tuple], codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Summed shares of both classes over the trees of a forest, in their order."""
    n = len(codes[0])
    negative, positive, mask, one = np.zeros(n), np.zeros(n), np.empty(n, np.uint64), np.empty(n, np.uint64)
    for words, shares in tree_parts:
        leaf = np.zeros(n)
        for w, masks in enumerate(words):
            np.take(masks[0], codes[0], out=mask, mode="clip")
            for m, code in zip(masks[1:], codes[1:]):
                np.take(m, code, out=one, mode="clip")
                mask &= one
            leaf += mask * 2.0 ** (WORD * w)
        exponent = leaf.view(np.int64) >> 52
        negative += shares[0][exponent]
        positive += shares[1][exponent]
    return negative, positive


def forest_confusions(alike: DataFrame, forests: list, features: str = "features") -> list[tuple[int, int, int, int]]:
    """``tn, fp, fn, tp`` of each forest over rows that hold ``features`` and how
    many ``negatives`` and ``positives`` they stand for."""
    spark = alike.sparkSession
    with ThreadPoolExecutor(len(forests)) as pool:
        nodes = list(pool.map(lambda forest: nodes_of(forest, spark), forests))
    cuts = [np.unique(np.concatenate([n["threshold"][(n["left"] >= 0) & (n["feature"] == f)] for n in nodes]))
            for f in range(forests[0].numFeatures)]
    trees = [leaves_of(n, cuts) for n in nodes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, parts, sums = [len(c) + 1 for c in cuts], None, np.zeros((len(trees), 4), dtype=np.int64)
        for batch in batches:
            parts = parts or [[part for tree in forest for part in masks_of(*tree, bins)] for forest in trees]
            for start in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(start, BATCH_ROWS)
                x = some.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
                codes = [np.searchsorted(c, v) for c, v in zip(cuts, x.T)]
                rows = [some.column(i).to_numpy() for i in (1, 2)]
                for i, forest in enumerate(parts):
                    negative, positive = votes(forest, codes)
                    sick = positive > negative
                    sums[i] += [n[side].sum() for n in rows for side in (~sick, sick)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(trees)), pa.int32()), *map(pa.array, sums.T)],
                                         names=["forest", "tn", "fp", "fn", "tp"])

    found = alike.select(vector_to_array(features).alias("x"), "negatives", "positives").mapInArrow(
        count, "forest int, tn long, fp long, fn long, tp long").groupBy("forest").agg(
        *[F.sum(name).alias(name) for name in ("tn", "fp", "fn", "tp")]).collect()
    counts = {r.forest: (r.tn, r.fp, r.fn, r.tp) for r in found}
    return [counts.get(i, (0, 0, 0, 0)) for i in range(len(forests))]
