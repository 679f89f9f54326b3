import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from vitalspark import spec
from vitalspark.functions.metrics import confusion_counts
from vitalspark.operators import forest_votes, models, ranges
from vitalspark.plans import  training
from vitalspark.plans.preprocessing import fitted_preprocessing

FIVE = [  # five made-up patients: ten features then the label
    (48.0, 118.0, 204.0, 161.0, 0.6, 0.0, 2.0, 0.0, 1.0, 0.0, 0),
    (67.0, 152.0, None, 128.0, 1.8, 1.0, 4.0, 1.0, 0.0, 1.0, 1),
    (41.0, 126.0, 232.0, 174.0, None, 1.0, 3.0, 0.0, 0.0, 0.0, 0),
    (59.0, 138.0, 276.0, 139.0, 2.6, 0.0, 4.0, 0.0, 2.0, 1.0, 1),
    (52.0, 132.0, 248.0, 155.0, 0.2, 1.0, 1.0, 1.0, 0.0, 0.0, 0),
]
SCHEMA = ", ".join(f"{c} double" for c in spec.FEATURES) + ", label int"


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame(FIVE, SCHEMA)


@pytest.fixture(scope="module")
def pipeline(spark, small_dir):
    rows = training.training_table(spark.read.parquet(f"{small_dir}/exam_records.parquet"))
    prefix = training.fit_prefix(rows)
    return training.fit_on_prefix(prefix, rows, "LogisticRegression")


def test_predictions_have_valid_shape_and_probabilities(pipeline, five):
    out = pipeline.transform(five).select("prediction", vector_to_array("probability").alias("p")).collect()
    assert len(out) == 5
    for r in out:
        assert r.prediction in (0.0, 1.0) and len(r.p) == 2
        assert all(0.0 <= v <= 1.0 for v in r.p) and math.isclose(sum(r.p), 1.0, abs_tol=1e-9)


def test_range_validation(spark, five):
    assert ranges.violated_columns(five, spec.VALID_RANGES) == []
    bad = spark.createDataFrame(
        [(121.0, *FIVE[0][1:])] + [FIVE[1][:2] + (-1.0,) + FIVE[1][3:]] + FIVE[2:], SCHEMA)
    assert ranges.violated_columns(bad, spec.VALID_RANGES) == ["age", "chol"]
    edge = spark.createDataFrame([(2.5, float("nan"), None)], "cp double, chol double, age double")
    assert ranges.violated_columns(edge, spec.VALID_RANGES) == []


def test_preprocessing_is_deterministic_complete_and_ten_wide(spark, small_dir, five):
    a = fitted_preprocessing(spark, small_dir)
    b = fitted_preprocessing(spark, small_dir)
    x = [tuple(r) for r in a.transform(five).select(*spec.FEATURES).collect()]
    y = [tuple(r) for r in b.transform(five).select(*spec.FEATURES).collect()]
    assert x == y
    assert len(x) == 5 and all(len(r) == 10 for r in x)
    assert all(v is not None and not math.isnan(v) for r in x for v in r)


def _newton_logistic(X, y, C=1.0, iters=100):
    n, d = X.shape
    Z = np.hstack([np.ones((n, 1)), X])
    s = np.where(y == 1, 1.0, -1.0)
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[0, 0] = 0.0
    for _ in range(iters):
        m = s * (Z @ theta)
        p = 1.0 / (1.0 + np.exp(m))
        grad = reg @ theta - C * Z.T @ (s * p)
        hess = reg + C * (Z.T * (p * (1 - p))) @ Z
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


def test_kernel_svm_beats_logistic_on_rings(spark):
    rng = np.random.default_rng(0)
    n = 600
    radius = np.where(np.arange(n) % 2 == 0, 1.0, 3.0) + rng.normal(0, 0.2, n)
    angle = rng.uniform(0, 2 * np.pi, n)
    rows = [(float(r * np.cos(a)), float(r * np.sin(a)), int(i % 2)) for i, (r, a) in enumerate(zip(radius, angle))]
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, y double, label int")).cache()

    def accuracy(model):
        out = model.transform(df)
        return out.filter(F.col("prediction") == F.col("label").cast("double")).count() / n

    svm = models.KernelSVM(featuresCol="features", labelCol="label", seed=1).fit(df)
    lr = models.logistic(n).fit(df)
    assert accuracy(svm) > 0.9 > accuracy(lr)
    probs = svm.transform(df).select(vector_to_array("probability").alias("p")).collect()
    assert all(0 <= r.p[1] <= 1 and math.isclose(r.p[0] + r.p[1], 1.0) for r in probs)


def test_forests_score_rows_alike_once(spark):
    draw = np.random.default_rng(8)
    a, b = np.round(draw.normal(size=5000), 2), draw.integers(0, 4, 5000)  # made-up points, many on a threshold
    label = (a + b / 2 + draw.normal(size=5000) > 1).astype(int)
    rows = VectorAssembler(inputCols=["a", "b", "c"], outputCol="selected").transform(spark.createDataFrame(
        list(zip(a.tolist(), b.tolist(), [1.0] * 5000, label.tolist())), "a double, b long, c double, label int")).cache()
    forests = [models.forest("selected", "label", num_trees=n, max_depth=depth).fit(rows.limit(300)) for n, depth in ((5, 30), (9, 4))]
    alike = models.rows_alike(rows, forests, "selected", "label")
    assert alike.count() <= 32 * 4 < rows.select("a", "b").distinct().count()
    wanted = [tuple(f.transform(rows).agg(*confusion_counts()).first()) for f in forests]
    assert training.confusions(forests, rows) == wanted


def test_forests_vote_like_their_trees(spark):
    draw = np.random.default_rng(5)
    points = [(*x, int(y)) for x, y in zip(draw.normal(size=(6000, 3)).tolist(), draw.integers(0, 2, 6000))]  # made-up noise
    rows = VectorAssembler(inputCols=["a", "b", "c"], outputCol="selected").transform(
        spark.createDataFrame(points, "a double, b double, c double, label int")).cache()
    # Trees of over 960 leaves, ties between two trees, and trees without a split.
    forests = [models.forest("selected", "label", num_trees=n, max_depth=depth, min_instances=least).fit(rows)
               for n, depth, least in ((2, 30, 1), (4, 6, 3), (3, 0, 1))]
    assert max(tree.numNodes for tree in forests[0].trees) > 2 * forest_votes.MOST_LEAVES
    alike = models.rows_alike(rows, forests, "selected", "label")
    wanted = [tuple(f.transform(rows).agg(*confusion_counts()).first()) for f in forests]
    assert forest_votes.forest_confusions(alike, forests, "selected") == wanted


def test_selector_keeps_the_informative_feature(spark):
    rng = np.random.default_rng(3)
    n = 800
    signal = rng.normal(size=n)
    rows = [(float(signal[i]), *[float(v) for v in rng.normal(size=5)], int(signal[i] > 0)) for i in range(n)]
    cols = ["s", "n1", "n2", "n3", "n4", "n5"]
    df = VectorAssembler(inputCols=cols, outputCol="features").transform(
        spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", label int"))
    sel = models.ImportanceSelector(featuresCol="features", labelCol="label", numTrees=30).fit(df)
    assert 0 in sel.indices()
    assert sel.importances()[0] == max(sel.importances())


def test_pipeline_with_custom_stages_saves_and_loads(spark, small_dir, five, tmp_path):
    rows = training.training_table(spark.read.parquet(f"{small_dir}/exam_records.parquet"))
    prefix = training.fit_prefix(rows)
    model = training.fit_on_prefix(prefix, rows, "SVC")
    model.write().overwrite().save(str(tmp_path / "svc"))
    again = PipelineModel.load(str(tmp_path / "svc"))
    a = model.transform(five).select("prediction", vector_to_array("probability").alias("p")).collect()
    b = again.transform(five).select("prediction", vector_to_array("probability").alias("p")).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_platt_scaling_orders_probabilities(spark):
    rows = [(float(m), int(m > 0) if abs(m) > 0.5 else int(i % 2)) for i, m in enumerate(np.linspace(-3, 3, 200))]
    a, c = models.platt(spark.createDataFrame(rows, "m double, label int"), "m", "label")
    assert a > 0 and abs(c) < 0.5


def test_training_workflow_saves_the_chosen_model(spark, small_dir, tmp_path):
    grid = {"numTrees": [5, 10], "maxDepth": [4], "minInstancesPerNode": [1]}
    rows = training.train_and_select(spark, small_dir, str(tmp_path), grid).orderBy("model_order").collect()
    assert [r.model for r in rows] == [*training.FAMILIES, "RandomForest_Tuned"]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].recall == max(r.recall for r in rows)
    assert PipelineModel.load(chosen[0].model_path).stages
    runs = {r.run_name: r.metrics for r in spark.read.parquet(str(tmp_path / "runs")).collect()}
    assert set(runs) == {r.model for r in rows}
    assert all(0.7 < runs[family]["cv_balanced_accuracy_mean"] < 0.95 for family in training.FAMILIES)


def test_kernel_svm_fits_on_a_bounded_sample(spark):
    # Made-up points: the class is the side of a line.
    points = [(float(i % 37), float(i % 11), int(i % 37 > 18)) for i in range(900)]
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(points, "x double, y double, label int"))
    out = models.KernelSVM(maxRows=200).fit(df).transform(df)
    assert out.filter(F.col("prediction") == F.col("label")).count() > 850
