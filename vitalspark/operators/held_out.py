"""A classifier for every group of rows, each learned from all other groups.

All groups are fitted together.  Preprocessing comes from value counts: those
of the whole table less those of the group.  Each Newton step of the logistic
regressions is one pass over the rows, which adds every row to the gradient and
curvature of all groups but its own.  What is kept per group is a few hundred
numbers, so groups may be many but should fit the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.metrics import confusion_counts, with_binary_metrics
from vitalspark.operators.quantiles import long_values, quantiles_wide, value_counts
from vitalspark.session import new_work_dir

MAX_STEPS = 30
TOLERANCE = 1e-9
BLOCK_ROWS = 2_048  # rows times models that fit a processor's cache


@dataclass
class Preparation:
    """Learned fill values, centres and scales of the continuous features, and
    the fill values and sorted categories of the others."""
    fill: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    categories: list[np.ndarray]

    def inputs(self, raw: np.ndarray) -> np.ndarray:
        """Model inputs of raw features, with a last column of ones."""
        filled = np.where(np.isnan(raw), self.fill, raw)
        n = len(self.centre)
        columns = [(filled[:, :n] - self.centre) / self.scale]
        for values, known in zip(filled[:, n:].T, self.categories):
            codes = np.minimum(np.searchsorted(known, values), len(known) - 1)
            columns.append(np.where(known[codes] == values, codes, -1)[:, None])
        return np.hstack([*columns, np.ones((len(raw), 1))])


def preparations(rows: DataFrame, group: str, sizes: dict[str, int], continuous, categorical) -> dict[str, Preparation]:
    """What each group's model prepares its inputs with, learned from the other
    groups.  A feature that they never fill counts as 0 throughout."""
    spark, columns = rows.sparkSession, [*continuous, *categorical]
    counts = value_counts(long_values(rows, columns, [group]), [group, "feature"])
    whole = counts.groupBy("feature", "value").agg(F.sum("cnt").alias("cnt")).select(
        F.explode(F.array(*map(F.lit, sizes))).alias(group), "feature", "value", "cnt")
    own = counts.select(group, "feature", "value", (-F.col("cnt")).alias("cnt"))
    path = new_work_dir(spark, "held_out")
    whole.union(own).groupBy(group, "feature", "value").agg(F.sum("cnt").alias("cnt")).where("cnt > 0").write.parquet(path)
    others = spark.read.parquet(path)

    numbers = others.where(F.col("feature").isin(*continuous))
    medians = {(r[group], r.feature): r.median for r in quantiles_wide(numbers, [group, "feature"], {"median": 0.5}).collect()}
    sums = {(r[group], r.feature): r for r in numbers.groupBy(group, "feature").agg(
        F.sum("cnt").alias("n"), F.sum(F.col("cnt") * F.col("value")).alias("first"),
        F.sum(F.col("cnt") * F.col("value") * F.col("value")).alias("second")).collect()}
    kinds = {(r[group], r.feature): r for r in others.where(F.col("feature").isin(*categorical)).groupBy(group, "feature").agg(
        F.max_by("value", F.struct("cnt", -F.col("value"))).alias("mode"), F.sort_array(F.collect_list("value")).alias("known")).collect()}

    made, total = {}, sum(sizes.values())
    for name, size in sizes.items():
        fill, centre, scale, categories = [], [], [], []
        for feature in continuous:
            median, found, n = medians.get((name, feature), 0.0), sums.get((name, feature)), total - size
            missing = n - (found.n if found else 0)
            mean = ((found.first if found else 0) + missing * median) / max(n, 1)
            spread = ((found.second if found else 0) + missing * median ** 2) / max(n, 1) - mean ** 2
            fill.append(median)
            centre.append(mean)
            scale.append(np.sqrt(spread) if spread > 1e-12 * max(1.0, mean ** 2) else 1.0)
        for feature in categorical:
            found = kinds.get((name, feature))
            fill.append(found.mode if found else 0.0)
            categories.append(np.array(found.known if found else [0.0]))
        made[name] = Preparation(np.array(fill), np.array(centre), np.array(scale), categories)
    return made


def batch_arrays(batch: pa.RecordBatch, names: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place in ``names`` of each row's group, raw features and labels of
    rows with these columns in order."""
    columns = [column.cast(pa.float64()).to_numpy(zero_copy_only=False) for column in batch.columns[1:]]
    groups = batch.column(0).dictionary_encode()
    places = {name: i for i, name in enumerate(names)}
    known = np.array([places[name] for name in groups.dictionary.to_pylist()], dtype=np.int64)
    return known[groups.indices.to_numpy()], np.column_stack(columns[:-1]), columns[-1]


def alike(made: dict[str, Preparation]) -> list[tuple[Preparation, np.ndarray]]:
    """Preparations with equal fill values and categories, as one of them and the
    places of all.  Their inputs differ in centres and scales only."""
    found = {}
    for i, one in enumerate(made.values()):
        found.setdefault((one.fill.tobytes(), *[c.tobytes() for c in one.categories]), (one, []))[1].append(i)
    return [(one, np.array(places)) for one, places in found.values()]


def fit_without_each(table: DataFrame, group: str, made: dict[str, Preparation], strength: float) -> dict[str, np.ndarray]:
    """Weights of each group's logistic regression, with the intercept last.

    They minimise the sum of losses plus the squared weights over ``2 *
    strength``.  A step that raises this sum is halved.

    Models with preparations that are ``alike`` are fitted on the same inputs, so
    that a pass prepares each row once for all of them.  Their penalties and the
    resulting weights are converted to each model's own centres and scales.
    """
    names, size = list(made), len(next(iter(made.values())).fill) + 1
    sets = alike(made)
    ratio, shift = np.ones((len(names), size)), np.zeros((len(names), size))  # own scale and centre in shared units
    for shared, places in sets:
        for i in places:
            own, n = made[names[i]], len(shared.scale)
            ratio[i, :n], shift[i, :n] = own.scale / shared.scale, (own.centre - shared.centre) / shared.scale
    penalty = ratio ** 2 / strength
    penalty[:, -1] = 0.0
    weights, steps = np.zeros((len(names), size)), np.zeros((len(names), size))
    best = np.full(len(names), np.inf)
    moving = np.ones(len(names), dtype=bool)
    for _ in range(MAX_STEPS):
        current = [(shared, places[moving[places]]) for shared, places in sets if moving[places].any()]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(names), 1 + size + size * size))
            for part in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS)):
                groups, raw, y = batch_arrays(part, names)
                for shared, places in current:
                    x = shared.inputs(raw)
                    others = groups[:, None] != places
                    z = x @ weights[places].T
                    small = np.exp(-np.abs(z))
                    p = np.where(z >= 0, 1.0, small) / (1 + small)
                    loss = np.maximum(z, 0) + np.log1p(small) - y[:, None] * z
                    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), size * size)
                    sums[places] += np.column_stack([(loss * others).sum(axis=0), ((p - y[:, None]) * others).T @ x,
                                                     (p * (1 - p) * others).T @ products])
            held = np.flatnonzero(moving)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held].tolist())], names=["model", "sums"])

        partial = table.mapInArrow(run, "model long, sums array<double>").select("model", F.posexplode("sums").alias("place", "value"))
        sums = np.zeros((len(names), 1 + size + size * size))
        for row in partial.groupBy("model", "place").agg(F.sum("value").alias("value")).collect():
            sums[row.model, row.place] = row.value
        for i in np.flatnonzero(moving):
            w = weights[i].copy()
            loss = sums[i, 0] + penalty[i] @ w ** 2 / 2
            if loss > best[i] + 1e-9 * abs(best[i]):
                steps[i] /= 2
                weights[i] = w - steps[i]  # half of the way back
            else:
                best[i] = loss
                curvature = sums[i, 1 + size:].reshape(size, size) + np.diag(penalty[i])
                steps[i] = np.linalg.lstsq(curvature, -(sums[i, 1:1 + size] + penalty[i] * w), rcond=None)[0]
                weights[i] = w + steps[i]
            moving[i] = np.abs(steps[i]).max() > TOLERANCE
        if not moving.any():
            break
    weights[:, -1] += (weights * shift).sum(axis=1)
    return dict(zip(names, weights * ratio))


def evaluate_without_each(rows: DataFrame, group: str, continuous, categorical, label: str = "label",
                          strength: float = 1.0) -> DataFrame:
    """How well a logistic regression learned from all other groups classifies
    each group: sizes, confusion counts and the metrics that follow from them.

    Features may be missing; ``group`` and ``label`` may not.  A group of one
    class has its row too.  Where there is only one group, nothing can be learned
    and every row is predicted as class 0.
    """
    features = [*continuous, *categorical]
    table = rows.select(group, *[F.col(c).cast("double") for c in features], F.col(label).cast("double").alias("label"))
    sizes = {r[group]: r["count"] for r in table.groupBy(group).count().orderBy(group).collect()}
    made = preparations(table, group, sizes, continuous, categorical) if sizes else {}
    weights = fit_without_each(table, group, made, strength) if sizes else {}
    names = list(made)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, raw, labels = batch_arrays(batch, names)
            predicted = np.zeros(len(groups), dtype=np.int32)
            for i in np.unique(groups):
                own = groups == i
                predicted[own] = made[names[i]].inputs(raw[own]) @ weights[names[i]] > 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels.astype(np.int32)), pa.array(predicted)],
                                             names=[group, "label", "prediction"])

    kind = table.schema[group].dataType.simpleString()
    predicted = table.mapInArrow(predict, f"`{group}` {kind}, label int, prediction int")
    counts = with_binary_metrics(predicted.groupBy(group).agg(*confusion_counts()))
    tested = F.expr("tn + fp + fn + tp")
    return counts.select(group, (F.lit(sum(sizes.values())) - tested).cast("long").alias("n_train"), tested.alias("n_test"),
                         F.expr("fn + tp").alias("n_pos"), "balanced_accuracy", "precision", "recall", "f1",
                         F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion"))
