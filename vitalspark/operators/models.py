"""Classifiers and the importance-based feature selector.

* Logistic regression with inverse regularization strength ``C``: Spark's
  objective is the mean loss plus ``regParam/2 * |w|^2``, so ``regParam =
  1 / (C * n)`` without standardization gives the same optimum as the sum of
  losses plus ``|w|^2 / (2 C)``; ``n`` is the row count of each fit.
* RBF-kernel support vector classifier, approximated: random Fourier features
  (Rahimi and Recht, 2007) with ``gamma = 1 / (d * variance of all inputs)``,
  a linear SVM on them (dual coordinate descent; Hsieh et al., 2008), and Platt
  scaling of out-of-fold margins into probabilities.  The class comes from
  the margin's sign.  It is fitted on at most ``maxRows`` rows, so that each
  of its linear solves fits one task.
* Random forest: bootstrapped Gini trees, ``sqrt(d)`` features per split;
  "unlimited" depth is Spark's maximum of 30.
* Selector: keeps the features whose forest importance is at least the
  median importance.

Custom stages keep their fitted numbers as parameters, so fitted pipelines
save and load with Spark ML persistence.  The kernel SVM scores whole batches
of rows with NumPy.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol, HasSeed
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.forests import summarize_forest
from vitalspark.operators.sampling import seeded_hash

# Default hyperparameters of the forest families (trees, depth, leaf size) and the tuning grid.
FOREST_TREES = 100
FOREST_MAX_DEPTH = 30
FOREST_GRID = {"numTrees": [100, 200], "maxDepth": [30, 10, 20], "minInstancesPerNode": [1, 2]}


def logistic(n_rows: int, C: float = 1.0, features: str = "features", label: str = "label",
             max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression matching inverse strength ``C`` on ``n_rows``."""
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=1.0 / (C * max(n_rows, 1)),
                              elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-10)


def forest(features: str = "features", label: str = "label", num_trees: int = FOREST_TREES,
           max_depth: int = FOREST_MAX_DEPTH, min_instances: int = 1, seed: int = 42) -> RandomForestClassifier:
    """Bootstrapped Gini forest; node ids are cached so deep trees stay cheap."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                                  minInstancesPerNode=min_instances, impurity="gini", bootstrap=True,
                                  featureSubsetStrategy="sqrt", seed=seed, maxBins=32,
                                  cacheNodeIds=True, maxMemoryInMB=2048)


def rows_alike(rows: DataFrame, forests: list, features: str = "features", label: str = "label") -> DataFrame:
    """One row for all that no tree of these forests can tell apart: ``features``
    and the number of ``negatives`` and ``positives``.

    Trees only ask whether a feature is at most some threshold.  So each feature
    is replaced by the lowest threshold it does not exceed, and the forests
    predict the same from it.  Features must be continuous.
    """
    cuts = [set() for _ in range(forests[0].numFeatures)]
    for forest in forests:
        for feature, threshold in re.findall(r"If \(feature (\d+) <= (\S+)\)", forest.toDebugString):
            cuts[int(feature)].add(float(threshold))
    known = {f"x{i}": sorted(values) for i, values in enumerate(cuts) if values}
    x = vector_to_array(features)
    parts = rows.select(F.col(label).alias("label"), *[x[int(name[1:])].alias(name) for name in known])
    if known:
        # Buckets leave out their upper end, thresholds belong to the lower side.
        ends = [[-math.inf, *np.nextafter(values, math.inf).tolist(), math.inf] for values in known.values()]
        parts = Bucketizer(splitsArray=ends, inputCols=list(known), outputCols=[f"{name}_part" for name in known],
                           handleInvalid="keep").transform(parts)
    counts = parts.groupBy(*[f"{name}_part" for name in known]).agg(
        F.count_if(F.col("label") == 0).alias("negatives"), F.count_if(F.col("label") == 1).alias("positives"))
    values = [F.array(*map(F.lit, [*known[name], math.inf, math.inf]))[F.col(f"{name}_part").cast("int")]
              if name in known else F.lit(0.0) for name in (f"x{i}" for i in range(len(cuts)))]
    return counts.select(array_to_vector(F.array(*values)).alias(features), "negatives", "positives")


class _Fitted(Params):
    fitted = Param(Params._dummy(), "fitted", "fitted numbers", typeConverter=TypeConverters.identity)


class ImportanceSelectorModel(Model, HasFeaturesCol, HasOutputCol, _Fitted,
                              DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the selected vector slots."""

    @keyword_only
    def __init__(self, *, featuresCol="features", outputCol="selected", fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def indices(self) -> list[int]:
        return list(self.getOrDefault(self.fitted)["indices"])

    def importances(self) -> list[float]:
        return list(self.getOrDefault(self.fitted)["importances"])

    def _transform(self, df: DataFrame) -> DataFrame:
        return VectorSlicer(inputCol=self.getFeaturesCol(), outputCol=self.getOutputCol(),
                            indices=self.indices()).transform(df)


class ImportanceSelector(Estimator, HasFeaturesCol, HasLabelCol, HasOutputCol, HasSeed,
                         DefaultParamsReadable, DefaultParamsWritable):
    """Fits a forest and keeps features with importance >= the median."""

    numTrees = Param(Params._dummy(), "numTrees", "trees of the ranking forest", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", outputCol="selected", seed=42, numTrees=100):
        super().__init__()
        self._setDefault(numTrees=100, outputCol="selected", seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ImportanceSelectorModel:
        imp = summarize_forest(df, self.getFeaturesCol(), self.getLabelCol(), self.getOrDefault(self.numTrees),
                               FOREST_MAX_DEPTH, seed=self.getSeed()).importances
        med = float(np.median(imp))
        keep = [i for i, v in enumerate(imp) if v >= med]
        return ImportanceSelectorModel(featuresCol=self.getFeaturesCol(), outputCol=self.getOutputCol(),
                                       fitted={"indices": keep, "importances": imp})


class KernelSVMModel(Model, HasFeaturesCol, _Fitted, DefaultParamsReadable, DefaultParamsWritable):
    """Random Fourier features, a linear margin and a sigmoid on the margin."""

    @keyword_only
    def __init__(self, *, featuresCol="features", fitted=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def margin(self, df: DataFrame) -> DataFrame:
        f = self.getOrDefault(self.fitted)
        W, b, coef = (np.array(f[name], dtype=float) for name in ("W", "b", "coef"))
        intercept, scale = float(f["intercept"]), math.sqrt(2.0 / len(b))

        def margins(x: pa.Array) -> pa.Array:
            rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), W.shape[1])
            return pa.array(scale * np.cos(rows @ W.T + b) @ coef + intercept)

        return df.withColumn("margin", F.arrow_udf(margins, "double")(vector_to_array(F.col(self.getFeaturesCol()))))

    def _transform(self, df: DataFrame) -> DataFrame:
        f = self.getOrDefault(self.fitted)
        scored = self.margin(df)
        p1 = 1.0 / (1.0 + F.exp(-(F.lit(float(f["a"])) * F.col("margin") + F.lit(float(f["c"])))))
        return (scored.withColumn("prediction", (F.col("margin") > 0).cast("double"))
                .withColumn("rawPrediction", array_to_vector(F.array(-F.col("margin"), F.col("margin"))))
                .withColumn("probability", array_to_vector(F.array(1.0 - p1, p1))))


class KernelSVM(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """RBF-kernel SVM approximated with random Fourier features, with Platt
    probabilities fitted on out-of-fold margins."""

    C = Param(Params._dummy(), "C", "inverse regularization strength", TypeConverters.toFloat)
    components = Param(Params._dummy(), "components", "random features", TypeConverters.toInt)
    calibrationFolds = Param(Params._dummy(), "calibrationFolds", "folds for Platt scaling", TypeConverters.toInt)
    maxRows = Param(Params._dummy(), "maxRows", "rows to fit on at most, picked by a seeded hash",
                    TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", seed=42, C=1.0, components=200,
                 calibrationFolds=5, maxRows=10_000):
        super().__init__()
        self._setDefault(C=1.0, components=200, calibrationFolds=5, maxRows=10_000, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> KernelSVMModel:
        fc, lc, seed = self.getFeaturesCol(), self.getLabelCol(), self.getSeed()
        summary = df.select(Summarizer.metrics("mean", "variance", "count").summary(F.col(fc)).alias("s")).first().s
        mean, var, n = summary["mean"].toArray(), summary["variance"].toArray(), int(summary["count"])
        d = len(mean)
        # Variance of all matrix entries: mean of squares minus squared mean.
        pop_var = var * (n - 1) / max(n, 1)
        total_var = float(np.mean(pop_var + mean ** 2) - np.mean(mean) ** 2)
        gamma = 1.0 / (d * total_var) if total_var > 0 else 1.0
        rng = np.random.default_rng(seed)
        D, C, k = (self.getOrDefault(p) for p in (self.components, self.C, self.calibrationFolds))
        W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(D, d))
        b = rng.uniform(0.0, 2.0 * math.pi, size=D)

        rows = df.select((F.col(lc) == 1).alias("positive"), vector_to_array(F.col(fc)).alias("x"))
        if n > self.getOrDefault(self.maxRows):
            rows = rows.orderBy(seeded_hash(seed, F.col("x"), salt="fit")).limit(self.getOrDefault(self.maxRows))

        def solve(part: pd.DataFrame) -> pd.DataFrame:
            """Fit on the rows outside this fold and give the margins inside it."""
            part = part.assign(x=part["x"].map(tuple)).sort_values(["x", "positive"])
            z = math.sqrt(2.0 / D) * np.cos(np.array(part["x"].tolist()) @ W.T + b)
            held = part["held"].to_numpy()
            weights = hinge_weights(z[~held], np.where(part["positive"], 1.0, -1.0)[~held], C, seed)
            return pd.DataFrame({"without": part["without"].iloc[:1], "weights": [weights],
                                 "margins": [z[held] @ weights[:-1] + weights[-1]],
                                 "labels": [part["positive"].to_numpy()[held].astype(int)]})

        # Fold k is empty: its solve uses every row and gives the final weights.
        # The solves are long and their rows few, so each gets a task of its own.
        fold = F.pmod(seeded_hash(seed, F.col("x"), salt="platt"), F.lit(k))
        solved = (rows.withColumn("fold", fold)
                  .withColumn("without", F.explode(F.sequence(F.lit(0), F.lit(k))))
                  .select("without", "positive", "x", (F.col("fold") == F.col("without")).alias("held"))
                  .repartitionByRange(k + 1, "without").groupBy("without").applyInPandas(
                      solve, "without int, weights array<double>, margins array<double>, labels array<int>").cache())
        weights = solved.where(F.col("without") == k).first().weights
        scores = solved.select(F.explode(F.arrays_zip("margins", "labels")).alias("s")).select("s.margins", "s.labels")
        slope, offset = platt(scores.coalesce(1), "margins", "labels")
        solved.unpersist()
        return KernelSVMModel(featuresCol=fc, fitted={
            "W": W.tolist(), "b": b.tolist(), "gamma": gamma, "coef": list(weights[:-1]), "intercept": weights[-1],
            "a": slope, "c": offset})


def hinge_weights(z: np.ndarray, sign: np.ndarray, C: float, seed: int, passes: int = 300,
                  tolerance: float = 1e-3) -> np.ndarray:
    """Weights of a linear SVM, the intercept last and penalized like them.

    Each step solves one row's dual variable exactly; a pass in which none
    moves by more than ``tolerance * C`` ends the search.
    """
    rows = np.hstack([z, np.ones((len(z), 1))]) * sign[:, None]
    norms = (rows ** 2).sum(axis=1)
    dual, weights, rng = [0.0] * len(rows), np.zeros(rows.shape[1]), np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            step = min(max(dual[i] + (1.0 - rows[i] @ weights) / norms[i], 0.0), C) - dual[i]
            if step:
                dual[i] += step
                weights += step * rows[i]
                largest = max(largest, abs(step))
        if largest <= tolerance * C:
            break
    return weights


def platt(scores: DataFrame, score: str, label: str) -> tuple[float, float]:
    """Sigmoid ``1 / (1 + exp(-(a s + c)))`` fitted by maximum likelihood with
    Platt's smoothed targets (each row counts as a weighted positive and a
    weighted negative)."""
    counts = scores.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")).first()
    t_pos = (counts.pos + 1.0) / (counts.pos + 2.0)
    t_neg = 1.0 / (counts.neg + 2.0)
    target = F.when(F.col(label) == 1, t_pos).otherwise(t_neg)
    rows = scores.select(array_to_vector(F.array(F.col(score))).alias("s"), target.alias("t"))
    weighted = (rows.select("s", F.lit(1.0).alias("y"), F.col("t").alias("w"))
                .unionByName(rows.select("s", F.lit(0.0).alias("y"), (1.0 - F.col("t")).alias("w"))))
    lr = LogisticRegression(featuresCol="s", labelCol="y", weightCol="w", regParam=0.0, standardization=False,
                            maxIter=200, tol=1e-10).fit(weighted)
    return float(lr.coefficients[0]), float(lr.intercept)
