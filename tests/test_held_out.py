"""Models without one site each, against separate fits.  All exams are made up."""

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from vitalspark.functions.metrics import confusion_counts
from vitalspark.operators import features, held_out, models

SCHEMA = "site string, age double, chol double, cp double, label int"


def made_up_exams():
    draw = random.Random(11)
    rows = []
    for site, size in (("a", 150), ("b", 60), ("c", 90)):
        for _ in range(size):
            age, chol, cp = draw.gauss(55, 9), draw.gauss(240, 40), float(draw.choice([1, 2, 3, 4] if site != "b" else [1, 9]))
            label = int(draw.gauss(0, 1) + (age - 55) / 9 + (cp - 2.5) > 0)
            rows.append((site, *(None if draw.random() < 0.1 else v for v in (age, chol, cp)), label))
    return rows + [("d", 50.0, float("nan"), None, 0)]


def test_equal_to_separate_fits(spark):
    rows = spark.createDataFrame(made_up_exams(), SCHEMA).repartition(3).cache()
    got = {r.site: r for r in held_out.evaluate_without_each(rows, "site", ["age", "chol"], ["cp"]).collect()}
    assert set(got) == set("abcd")
    for site in "abd":
        train, test = rows.where(F.col("site") != site), rows.where(F.col("site") == site)
        prepare = features.fit_preprocessing(train, ["age", "chol"], ["cp"])
        gather = VectorAssembler(inputCols=["age", "chol", "cp"], outputCol="features")
        model = models.logistic(train.count()).fit(gather.transform(prepare.transform(train)))
        tn, fp, fn, tp = model.transform(gather.transform(prepare.transform(test))).agg(*confusion_counts()).first()
        assert got[site].confusion == [[tn, fp], [fn, tp]]
        assert (got[site].n_train, got[site].n_test, got[site].n_pos) == (train.count(), tn + fp + fn + tp, fn + tp)


def test_models_with_equal_fills_share_their_inputs(spark):
    # Twelve made-up sites, all but the last with the same values in another order.
    exams = [(f"s{site}", 40.0 + (i + site) % 21, 200.0 + i % 7, float(i % 3), int((i + site) % 21 > 10))
             for site in range(11) for i in range(63)]
    exams += [("s11", 70.0, 300.0, 9.0, 1)]
    rows = spark.createDataFrame(exams, SCHEMA)
    sizes = {r.site: r["count"] for r in rows.groupBy("site").count().orderBy("site").collect()}
    made = held_out.preparations(rows, "site", sizes, ["age", "chol"], ["cp"])
    assert sorted(len(places) for _, places in held_out.alike(made)) == [1, 11]


@pytest.mark.parametrize("rows", [[], [("a", 50.0, 200.0, 1.0, 1)], [("a", 50.0, None, 1.0, 1), ("b", 40.0, None, 2.0, 1)]])
def test_too_little_to_learn_from(spark, rows):
    got = held_out.evaluate_without_each(spark.createDataFrame(rows, SCHEMA), "site", ["age", "chol"], ["cp"]).collect()
    assert {r.site: r.n_test for r in got} == {row[0]: 1 for row in rows}
