"""Forests grown in parts, against Spark's own learner.  All rows are made up."""

import random

import pytest
from pyspark.ml.feature import VectorAssembler

from vitalspark.operators import forests, models


def made_up(spark, n: int, positive=None):
    draw = random.Random(5)
    rows = []
    for _ in range(n):
        a, b, c = draw.gauss(0, 1), float(draw.randrange(4)), draw.choice([0.0, draw.random()])
        rows.append((a, b, c, int(a + b / 2 + draw.gauss(0, 1) > 1) if positive is None else positive))
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(
        spark.createDataFrame(rows, "a double, b double, c double, label int"))


def test_parts_and_partitions_do_not_change_the_forest(spark):
    rows = made_up(spark, 3000).cache()
    whole = forests.summarize_forest(rows, "features", "label", num_trees=40)
    parts = forests.summarize_forest(rows.repartition(5), "features", "label", num_trees=40, part=600)
    assert parts.total_nodes == whole.total_nodes
    assert parts.importances == pytest.approx(whole.importances, rel=1e-12)  # gains are added in another order
    spark_forest = models.forest("features", "label", num_trees=40).fit(rows)
    assert whole.total_nodes == pytest.approx(spark_forest.totalNumNodes, rel=0.05)
    assert whole.importances == pytest.approx(spark_forest.featureImportances.toArray().tolist(), abs=0.04)


def test_depth_and_leaf_size_hold_in_every_part(spark):
    rows = made_up(spark, 600).cache()
    for part in (20, 10_000):
        stump = forests.summarize_forest(rows, "features", "label", num_trees=7, max_depth=1, part=part)
        assert 7 <= stump.total_nodes <= 21
        assert forests.summarize_forest(rows, "features", "label", num_trees=7, smallest=601, part=part).total_nodes <= 21


def test_one_class_gives_leaves_only(spark):
    assert forests.summarize_forest(made_up(spark, 50, positive=1), "features", "label", num_trees=3) == \
        forests.ForestSummary([0.0] * 3, 3, 3)
