"""Training: split, cross-validate, fit three model families, tune the forest,
compare and keep the best model.

Everything learned is learned from training rows only: preprocessing and the
importance selector are refitted inside every fold.  The fitted prefix of
each fold (preprocessing, assembly, selection) is shared by every model
family and every forest candidate, so each fold's prefix is fitted once.
Fits of different folds and candidates run as concurrent Spark jobs.
Training rows are written to the shared work folder so the folds do not
recompute the preparation.
"""

from __future__ import annotations

import itertools
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark import spec
from vitalspark.functions import metrics as M
from vitalspark.operators import features, models, sampling
from vitalspark.operators.forest_votes import forest_confusions
from vitalspark.operators.prepare import training_table
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

FAMILIES = ("LogisticRegression", "SVC", "RandomForest")
PARALLELISM = 8

# Selectors and classifiers are fitted on this many training rows at most;
# preprocessing is learned from all of them, and all held-out rows are scored.
FIT_ROWS = 1_000


# ---- training rows -------------------------------------------------------

def keyed_training_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows with ``row_key``, a hash of the whole row: identical rows
    share a key, which keeps splits reproducible without an identifier."""
    return prepared.withColumn("row_key", F.xxhash64(*[F.col(c) for c in prepared.columns]))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as written to the shared work folder, in few files if small."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def split_rows(spark: SparkSession, folder: str, seed: int = spec.SEED):
    """(train, test) of the table prepared from the exam records."""
    return split_prepared(stored(training_table(read_table(spark, folder, "exam_records")), "prepared"), seed)


def split_prepared(prepared: DataFrame, seed: int = spec.SEED):
    """(train, test) of a prepared table, stratified and stored."""
    rows = keyed_training_rows(prepared)
    split = stored(sampling.stratified_split(rows, "row_key", spec.LABEL, spec.TEST_FRACTION, seed), "split")
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    return train, test


def with_folds(train: DataFrame, k: int = spec.FOLDS, seed: int = spec.SEED) -> DataFrame:
    return stored(sampling.stratified_folds(train, "row_key", spec.LABEL, k, seed), "folds")


# ---- pipelines -----------------------------------------------------------

def prefix_pipeline(select: bool = True) -> Pipeline:
    """Preprocessing, assembly into ``features`` and (optionally) selection
    into ``selected``."""
    stages = [features.Preprocessor(continuousCols=list(spec.CONTINUOUS), categoricalCols=list(spec.CATEGORICAL))]
    stages.append(VectorAssembler(inputCols=list(spec.FEATURES), outputCol="features"))
    if select:
        stages.append(models.ImportanceSelector(featuresCol="features", labelCol=spec.LABEL, outputCol="selected"))
    return Pipeline(stages=stages)


def classifier(family: str, n_rows: int, params: dict | None = None, features_col: str = "selected"):
    params = params or {}
    if family == "LogisticRegression":
        return models.logistic(n_rows, features=features_col, label=spec.LABEL)
    if family == "SVC":
        return models.KernelSVM(featuresCol=features_col, labelCol=spec.LABEL, seed=spec.SEED)
    if family == "RandomForest":
        return models.forest(features_col, spec.LABEL, num_trees=params.get("numTrees", models.FOREST_TREES),
                             max_depth=params.get("maxDepth", models.FOREST_MAX_DEPTH),
                             min_instances=params.get("minInstancesPerNode", 1), seed=spec.SEED)
    raise ValueError(f"Unknown model family {family}")


def rows_to_fit(rows: DataFrame, limit: int = FIT_ROWS, seed: int = spec.SEED) -> DataFrame:
    """At most ``limit`` rows, each class in proportion, picked by a seeded
    hash of their values; few enough for one partition."""
    classes = {r[spec.LABEL]: r["count"] for r in rows.groupBy(spec.LABEL).count().collect()}
    total = sum(classes.values())
    if total <= limit:
        return rows.coalesce(1)
    order = F.xxhash64(*spec.FEATURES, F.lit(seed))
    picked = [rows.where(F.col(spec.LABEL) == value).orderBy(order).limit(max(1, limit * n // total))
              for value, n in sorted(classes.items())]
    return reduce(DataFrame.unionByName, picked).coalesce(1)


def fit_prefix(train: DataFrame, chosen: DataFrame | None = None) -> PipelineModel:
    """Preprocessing learned from all rows and the selector from the
    ``chosen`` ones, by default ``rows_to_fit``."""
    prepare = prefix_pipeline(select=False).fit(train)
    selector = models.ImportanceSelector(featuresCol="features", labelCol=spec.LABEL, outputCol="selected")
    sample = prepare.transform(chosen or rows_to_fit(train)).select(spec.LABEL, "features").cache()
    fitted = PipelineModel(stages=[*prepare.stages, selector.fit(sample)])
    sample.unpersist()
    return fitted


def fit_on_prefix(prefix: PipelineModel, prepared_train: DataFrame, family: str,
                  params: dict | None = None, chosen: DataFrame | None = None) -> PipelineModel:
    """A classifier fitted on the ``chosen`` rows, by default ``rows_to_fit``."""
    sample = prefix.transform(chosen or rows_to_fit(prepared_train)).select(spec.LABEL, "selected").cache()
    model = classifier(family, sample.count(), params).fit(sample)
    sample.unpersist()
    return PipelineModel(stages=[*prefix.stages, model])


def confusions(fitted: list, rows: DataFrame) -> list[tuple[int, int, int, int]]:
    """``tn, fp, fn, tp`` of each classifier over rows that hold the label and
    the ``selected`` features.  Forests, which are slow to ask, score rows that
    they cannot tell apart once, and all in one pass."""
    def one(model) -> tuple[int, int, int, int]:
        r = model.transform(rows).agg(*M.confusion_counts(spec.LABEL)).first()
        return r.tn, r.fp, r.fn, r.tp

    forests = [model for model in fitted if isinstance(model, RandomForestClassificationModel)]
    others = [model for model in fitted if model not in forests]
    with ThreadPoolExecutor(PARALLELISM) as pool:
        counts = dict(zip(map(id, others), pool.map(one, others)))
    if forests:
        alike = models.rows_alike(rows, forests, "selected", spec.LABEL).repartition(
            rows.sparkSession.sparkContext.defaultParallelism)
        counts |= zip(map(id, forests), forest_confusions(alike, forests, "selected"))
    return [counts[id(model)] for model in fitted]


def metrics_on(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row with the confusion counts and metrics of a fitted pipeline."""
    return classifier_metrics(model, PipelineModel(stages=model.stages[:-1]).transform(rows).select(spec.LABEL, "selected"))


def classifier_metrics(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """The same over rows that hold the label and the ``selected`` features."""
    return M.with_binary_metrics(prepared.sparkSession.createDataFrame(
        confusions(model.stages[-1:], prepared), "tn long, fp long, fn long, tp long"))


def metrics_of(pred: DataFrame, keys=()) -> DataFrame:
    return M.with_binary_metrics(pred.groupBy(*keys).agg(*M.confusion_counts()))


# ---- cross-validation ----------------------------------------------------

@dataclass
class FoldData:
    """The label and selected features of a fold's rows, both persisted."""
    fold: int
    sample: DataFrame
    n_sample: int
    held: DataFrame


def fold_data(folded: DataFrame, k: int = spec.FOLDS) -> list[FoldData]:
    """Fit the shared prefix of every fold, concurrently."""
    def one(fold: int) -> FoldData:
        train = folded.filter(F.col("fold") != fold).drop("fold")
        held = folded.filter(F.col("fold") == fold).drop("fold")
        chosen = rows_to_fit(train).persist()
        prefix = fit_prefix(train, chosen)
        sample = prefix.transform(chosen).select(spec.LABEL, "selected").persist()
        return FoldData(fold, sample, sample.count(), prefix.transform(held).select(spec.LABEL, "selected").persist())
    with ThreadPoolExecutor(PARALLELISM) as pool:
        return list(pool.map(one, range(k)))


def held_out_metrics(folds: list[FoldData], candidates: list[tuple], key: str) -> DataFrame:
    """Metrics on the held-out rows of every fold for every candidate, given as
    (name, family, parameters).  Models are reduced to their four confusion
    counts fold by fold, so that few are kept at a time."""
    def one(fd: FoldData) -> list[tuple]:
        with ThreadPoolExecutor(PARALLELISM) as pool:
            fitted = list(pool.map(lambda c: classifier(c[1], fd.n_sample, c[2]).fit(fd.sample), candidates))
        return [(name, fd.fold, *counts) for (name, _, _), counts in zip(candidates, confusions(fitted, fd.held))]
    with ThreadPoolExecutor(max(1, PARALLELISM // len(candidates))) as pool:
        counts = list(itertools.chain.from_iterable(pool.map(one, folds)))
    kind = "int" if isinstance(candidates[0][0], int) else "string"
    spark = folds[0].held.sparkSession
    return M.with_binary_metrics(spark.createDataFrame(
        counts, f"{key} {kind}, fold int, tn long, fp long, fn long, tp long"))


def cross_validate_families(folds: list[FoldData], families=FAMILIES) -> DataFrame:
    """Per family and fold: metrics on the held-out rows."""
    return held_out_metrics(folds, [(family, family, None) for family in families], "model")


def cv_means(per_fold: DataFrame) -> DataFrame:
    """Unweighted means over folds of the four metrics."""
    return per_fold.groupBy("model").agg(*[F.avg(m).alias(f"cv_{m}") for m in
                                           ("balanced_accuracy", "precision", "recall", "f1")])


def grid_candidates(grid: dict = models.FOREST_GRID) -> list[dict]:
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def grid_search_forest(folds: list[FoldData], grid: dict = models.FOREST_GRID) -> DataFrame:
    """Mean held-out recall of every forest candidate; the first candidate in
    grid order wins ties."""
    cands = grid_candidates(grid)
    per_fold = held_out_metrics(folds, [(i, "RandomForest", c) for i, c in enumerate(cands)], "candidate")
    means = per_fold.groupBy("candidate").agg(F.avg("recall").alias("cv_recall"))
    spark = per_fold.sparkSession
    params = spark.createDataFrame(
        [(i, c["numTrees"], c["maxDepth"], c["minInstancesPerNode"]) for i, c in enumerate(cands)],
        "candidate int, num_trees int, max_depth int, min_instances_per_node int")
    ranked = params.join(means, "candidate")
    # One row per candidate: ranking the small table in one window is cheap.
    order = Window.orderBy(F.col("cv_recall").desc(), F.col("candidate").asc())
    return ranked.withColumn("rank", F.row_number().over(order))


# ---- run records ---------------------------------------------------------

def record_runs(spark: SparkSession, runs: DataFrame, path: str) -> None:
    """Append run records (name, family, params, metrics, confusion matrix)."""
    runs.write.mode("append").parquet(path)


def run_rows(name: str, family: str, params: dict, test: DataFrame, cv: dict | None, tags: dict | None = None):
    spark = test.sparkSession
    m = test.first()
    metrics = {"balanced_accuracy": m.balanced_accuracy, "precision": m.precision, "recall": m.recall,
               "f1_score": m.f1}
    if cv:
        metrics.update({f"cv_{k}_mean": v for k, v in cv.items()})
    confusion = [[int(m.tn), int(m.fp)], [int(m.fn), int(m.tp)]]
    texts = [{k: str(v) for k, v in values.items()} for values in (tags or {}, params)]
    return spark.createDataFrame(
        [(str(uuid.uuid4()), name, family, *texts, metrics, json.dumps(confusion))],
        "run_id string, run_name string, model_family string, tags map<string,string>, params map<string,string>, "
        "metrics map<string,double>, confusion_json string")


# ---- workflows -----------------------------------------------------------

def train_and_select(spark: SparkSession, folder: str, work_dir: str | None = None,
                     grid: dict = models.FOREST_GRID, families=FAMILIES) -> DataFrame:
    """Train from the exam records; see ``select_model``."""
    return select_model(*split_rows(spark, folder), work_dir or new_work_dir(spark, "training"), grid, families)


def select_model(train: DataFrame, test: DataFrame, work_dir: str, grid: dict = models.FOREST_GRID,
                 families=FAMILIES, tags: dict | None = None) -> DataFrame:
    """Cross-validate and fit every family, tune the forest, compare on the
    test rows, choose by test recall (first wins ties) and save the chosen
    pipeline.  Returns the comparison table.  Run records, which carry the
    ``tags``, go to ``runs`` under ``work_dir``."""
    spark = train.sparkSession
    folds = fold_data(with_folds(train))
    cv = {r.model: r.asDict() for r in cv_means(cross_validate_families(folds, families)).collect()}
    chosen_rows = rows_to_fit(train).persist()
    full_prefix = fit_prefix(train, chosen_rows)
    held = full_prefix.transform(test).select(spec.LABEL, "selected").persist()  # every model is asked about them
    selected = [spec.FEATURES[i] for i in full_prefix.stages[-1].indices()]
    tags = {**(tags or {}), "selected_features": ",".join(selected)}

    fitted, rows = {}, []
    for order, family in enumerate(families):
        model = fit_on_prefix(full_prefix, train, family, chosen=chosen_rows)
        fitted[family] = model
        test_metrics = classifier_metrics(model, held)
        cv_family = {k.removeprefix("cv_"): v for k, v in cv[family].items() if k.startswith("cv_")}
        record_runs(spark, run_rows(family, family, {"seed": spec.SEED, "fit_rows": FIT_ROWS}, test_metrics, cv_family, tags),
                    f"{work_dir}/runs")
        rows.append((order, family, test_metrics))

    tuned = grid_search_forest(folds, grid)
    best = tuned.filter("rank = 1").first()
    best_params = {"numTrees": best.num_trees, "maxDepth": best.max_depth,
                   "minInstancesPerNode": best.min_instances_per_node}
    tuned_model = fit_on_prefix(full_prefix, train, "RandomForest", best_params, chosen_rows)
    fitted["RandomForest_Tuned"] = tuned_model
    tuned_metrics = classifier_metrics(tuned_model, held)
    for rows_kept in (chosen_rows, held, *(kept for fold in folds for kept in (fold.sample, fold.held))):
        rows_kept.unpersist()
    record_runs(spark, run_rows("RandomForest_Tuned", "RandomForest", {**best_params, "tuned": True, "seed": spec.SEED, "fit_rows": FIT_ROWS},
                                tuned_metrics, None, tags), f"{work_dir}/runs")
    rows.append((len(families), "RandomForest_Tuned", tuned_metrics))

    table = None
    for order, name, tm in rows:
        part = tm.select(F.lit(order).alias("model_order"), F.lit(name).alias("model"), "balanced_accuracy",
                         "precision", "recall", "f1",
                         F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion"),
                         F.array(*map(F.lit, selected)).alias("selected_features"))
        table = part if table is None else table.unionByName(part)
    table = table.cache()
    chosen = table.orderBy(F.col("recall").desc(), F.col("model_order").asc()).first().model
    fitted[chosen].write().save(f"{work_dir}/best_model")
    return table.withColumn("chosen", F.col("model") == F.lit(chosen)).withColumn(
        "model_path", F.when(F.col("chosen"), F.lit(f"{work_dir}/best_model")))


def fit_family_on_all(spark: SparkSession, folder: str, family: str, select: bool = False):
    """Fit one family on the whole prepared table (preprocessing included)."""
    rows = stored(training_table(read_table(spark, folder, "exam_records")), "rows")
    prefix = prefix_pipeline(select=select).fit(rows)
    col = "selected" if select else "features"
    model = classifier(family, rows.count(), features_col=col).fit(prefix.transform(rows))
    return rows, prefix, model

