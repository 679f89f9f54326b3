"""Preprocessing learned on training rows only and reused unchanged.

Continuous features: median imputation, then centring and scaling by the
population standard deviation (1 for a constant column).  Categorical
features: mode imputation (smallest value on ties), then ordinal codes of the
sorted training values, with -1 for values never seen in training.

Each statistic is first a small lazy DataFrame (one row per feature or per
category), so it can be inspected as a report; the ``pyspark.ml`` estimators
below collect those few rows as fitted parameters and apply them as literal
column expressions, which keeps scoring a single narrow, code-generated stage.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import nan_to_null
from vitalspark.operators.quantiles import long_values, quantiles_wide, value_counts
from vitalspark.session import new_work_dir


def _with_all_features(stats: DataFrame, columns, check: str) -> DataFrame:
    """Right-join the statistics to the full feature list and fail, naming the
    feature, when one has no usable value."""
    names = stats.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _ord int")
    joined = names.join(stats, "feature", "left")
    failure = F.raise_error(F.concat(F.lit("No non-missing values to fit feature "), F.col("feature")))
    return joined.withColumn("_ok", F.when(F.col(check).isNull() | (F.col(check) == 0), failure)
                             .otherwise(F.lit(True))).filter(F.col("_ok")).drop("_ok")


def median_table(rows: DataFrame, columns) -> DataFrame:
    """``feature, n_used, median``: the fill value of each continuous feature."""
    counts = value_counts(long_values(rows, columns), ["feature"])
    med = quantiles_wide(counts, ["feature"], {"median": 0.5}).withColumnRenamed("n", "n_used")
    out = _with_all_features(med, columns, "n_used")
    return out.orderBy("_ord").select("feature", F.col("n_used").cast("bigint"), "median")


def scaler_table(rows: DataFrame, columns, medians: DataFrame | None = None) -> DataFrame:
    """``feature, mean, std, scale`` of each column, missing values first
    filled with the given medians (or ignored without them)."""
    wide = rows.select(*[nan_to_null(F.col(c)).alias(c) for c in columns])
    filled = wide.unpivot([], list(columns), "feature", "value")
    if medians is not None:
        # One row per feature: broadcast the medians to the scan.
        filled = filled.join(F.broadcast(medians.select("feature", "median")), "feature").select(
            "feature", F.coalesce("value", "median").alias("value"))
    stats = filled.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return stats.select("feature", "mean", "std",
                        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"))


def mode_table(rows: DataFrame, columns) -> DataFrame:
    """``feature, mode, rows``: most frequent value, smallest on ties."""
    counts = value_counts(long_values(rows, columns), ["feature"])
    best = counts.groupBy("feature").agg(
        F.max(F.struct(F.col("cnt"), (-F.col("value")).alias("neg"))).alias("m"))
    stats = best.select("feature", (-F.col("m.neg")).alias("mode"), F.col("m.cnt").alias("rows"))
    out = _with_all_features(stats, columns, "rows")
    return out.orderBy("_ord").select("feature", "mode", F.col("rows").cast("bigint"))


def code_table(rows: DataFrame, columns) -> DataFrame:
    """``feature, value, code``: sorted distinct values numbered from 0."""
    distinct = long_values(rows, columns).select("feature", "value").distinct()
    # Category sets are small (they become the fitted model), so one ordered
    # window per feature is bounded.
    w = Window.partitionBy("feature").orderBy("value")
    return distinct.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


# ---- pyspark.ml stages ---------------------------------------------------

class _Stats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics per column",
                  typeConverter=TypeConverters.identity)


class _Stage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)


class _FittedStage(Model, HasInputCols, _Stats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, stats=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def statistics(self) -> dict:
        return self.getOrDefault(self.stats)


class MedianImputerModel(_FittedStage):
    """Fills NULL and NaN with the fitted medians."""

    def _transform(self, df: DataFrame) -> DataFrame:
        med = self.statistics()
        return df.withColumns({c: F.coalesce(nan_to_null(F.col(c)), F.lit(float(med[c])))
                               for c in self.getInputCols()})


class MedianImputer(Estimator, _Stage):
    """Learns the median of each input column."""

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        rows = median_table(df, self.getInputCols()).collect()
        return MedianImputerModel(inputCols=self.getInputCols(), stats={r.feature: r.median for r in rows})


class PopulationScalerModel(_FittedStage):
    """``(x - mean) / scale`` with the fitted values."""

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.statistics()
        return df.withColumns({c: (F.col(c) - F.lit(float(st[c][0]))) / F.lit(float(st[c][1]))
                               for c in self.getInputCols()})


class PopulationScaler(Estimator, _Stage):
    """Learns mean and population standard deviation (scale 1 when it is 0).
    Input columns are expected to be complete (imputed first)."""

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        rows = scaler_table(df, cols).collect()
        return PopulationScalerModel(inputCols=cols, stats={r.feature: [r.mean, r.scale] for r in rows})


class ModeImputerModel(_FittedStage):
    """Fills NULL and NaN with the fitted modes."""

    def _transform(self, df: DataFrame) -> DataFrame:
        mode = self.statistics()
        return df.withColumns({c: F.coalesce(nan_to_null(F.col(c)), F.lit(float(mode[c])))
                               for c in self.getInputCols()})


class ModeImputer(Estimator, _Stage):
    """Learns the most frequent value of each input column."""

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        rows = mode_table(df, self.getInputCols()).collect()
        return ModeImputerModel(inputCols=self.getInputCols(), stats={r.feature: r.mode for r in rows})


class OrdinalCoderModel(_FittedStage):
    """Replaces each value by its code; unseen values become -1."""

    def _transform(self, df: DataFrame) -> DataFrame:
        codes = self.statistics()
        out = {}
        for c in self.getInputCols():
            pairs = [x for v, k in zip(codes[c], range(len(codes[c]))) for x in (F.lit(float(v)), F.lit(float(k)))]
            lookup = F.create_map(*pairs) if pairs else None
            value = nan_to_null(F.col(c))
            coded = F.try_element_at(lookup, value) if lookup is not None else F.lit(None).cast("double")
            out[c] = F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
                F.coalesce(coded, F.lit(-1.0)))
        return df.withColumns(out)


class OrdinalCoder(Estimator, _Stage):
    """Learns the sorted distinct values of each input column."""

    def _fit(self, df: DataFrame) -> OrdinalCoderModel:
        cols = self.getInputCols()
        rows = code_table(df, cols).orderBy("feature", "code").collect()
        codes = {c: [] for c in cols}
        for r in rows:
            codes[r.feature].append(r.value)
        return OrdinalCoderModel(inputCols=cols, stats=codes)


def preprocessing_pipeline(continuous, categorical) -> Pipeline:
    """Median imputation and scaling of continuous columns, mode imputation
    and ordinal codes of categorical ones; other columns pass through."""
    cont, cat = list(continuous), list(categorical)
    stages = []
    if cont:
        stages += [MedianImputer(inputCols=cont), PopulationScaler(inputCols=cont)]
    if cat:
        stages += [ModeImputer(inputCols=cat), OrdinalCoder(inputCols=cat)]
    return Pipeline(stages=stages)


def fit_preprocessing(train: DataFrame, continuous, categorical) -> PipelineModel:
    """Fit all four stages from one pass over the training rows.

    Every statistic is a function of the per-feature value counts: the median
    is an order statistic of them, the filled mean and spread add the missing
    rows at the median, the mode is the largest count and the codes are the
    sorted values.  So the rows are scanned once into a (small) stored table of
    value counts, and each statistic is a small job over that table.  The
    result equals fitting the stages one after another.
    """
    cont, cat = list(continuous), list(categorical)
    everything = train.select(*[F.col(c) for c in cont + cat], F.lit(1.0).alias("_rows"))
    path = new_work_dir(train.sparkSession, "value_counts")
    value_counts(long_values(everything, cont + cat + ["_rows"]), ["feature"]).write.parquet(path)
    counts = train.sparkSession.read.schema("feature string, value double, cnt long").parquet(path)
    total = counts.filter(F.col("feature") == "_rows").select("cnt").first()
    total = int(total.cnt) if total else 0
    stages = []
    if cont:
        stages += _continuous_stages(counts.filter(F.col("feature").isin(cont)), cont, total)
    if cat:
        stages += _categorical_stages(counts.filter(F.col("feature").isin(cat)), cat)
    return PipelineModel(stages=stages)


class Preprocessor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """All four preprocessing stages as one estimator fitted in one pass
    (see :func:`fit_preprocessing`); the fitted model is a ``PipelineModel``
    of the four fitted stages."""

    continuousCols = Param(Params._dummy(), "continuousCols", "continuous columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, continuousCols=None, categoricalCols=None):
        super().__init__()
        self._setDefault(continuousCols=[], categoricalCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PipelineModel:
        return fit_preprocessing(df, self.getOrDefault(self.continuousCols), self.getOrDefault(self.categoricalCols))


def _require_all(found: dict, columns) -> None:
    absent = [c for c in columns if c not in found]
    if absent:
        raise ValueError(f"No non-missing values to fit feature {absent[0]}")


def _continuous_stages(counts: DataFrame, cols, total: int):
    med = {r.feature: r.median for r in quantiles_wide(counts, ["feature"], {"median": 0.5}).collect()}
    _require_all(med, cols)
    used = counts.groupBy("feature").agg(F.sum("cnt").alias("n_used"),
                                         F.sum(F.col("cnt") * F.col("value")).alias("s1"))
    first = {r.feature: r for r in used.collect()}
    means = {c: (first[c].s1 + (total - first[c].n_used) * med[c]) / total for c in cols}
    mean_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(float(means[c])))])
    dev = F.col("value") - mean_map[F.col("feature")]
    second = {r.feature: r.ss for r in counts.groupBy("feature").agg(
        F.sum(F.col("cnt") * dev * dev).alias("ss")).collect()}
    scales = {}
    for c in cols:
        gap = med[c] - means[c]
        std = math.sqrt(max((second[c] + (total - first[c].n_used) * gap * gap) / total, 0.0))
        scales[c] = [means[c], std if std != 0 else 1.0]
    return [MedianImputerModel(inputCols=cols, stats=med), PopulationScalerModel(inputCols=cols, stats=scales)]


def _categorical_stages(counts: DataFrame, cols):
    best = counts.groupBy("feature").agg(F.max(F.struct(F.col("cnt"), (-F.col("value")).alias("neg"))).alias("m"))
    modes = {r.feature: -r.m.neg for r in best.collect()}
    _require_all(modes, cols)
    codes = {c: [] for c in cols}
    for r in counts.select("feature", "value").orderBy("feature", "value").collect():
        codes[r.feature].append(r.value)
    return [ModeImputerModel(inputCols=cols, stats=modes), OrdinalCoderModel(inputCols=cols, stats=codes)]
