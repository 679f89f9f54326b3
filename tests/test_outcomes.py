"""Accuracy by confirmed diagnoses, and reasons behind scores."""

import datetime as dt

import pytest

from vitalspark import spec
from vitalspark.plans import explanations, outcomes, training
from vitalspark.sources.tables import read_table

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_latest_outcome_holds(spark):
    # Made-up outcomes: a correction, a withdrawal, a copy and a tie.
    rows = [(1, 10, 0, 0.0), (2, 10, 5, 2.0), (2, 10, 5, 2.0), (3, 11, 1, 3.0), (4, 11, 2, None),
            (5, 12, 1, 1.0), (6, 12, 1, 0.0), (7, 13, 1, float("nan"))]
    table = spark.createDataFrame([(o, r, DAY + dt.timedelta(days=d), s) for o, r, d, s in rows],
                                  "outcome_id long, request_id long, recorded_at timestamp, severity double")
    assert {r.request_id: r.label for r in outcomes.confirmed_labels(table).collect()} == {10: 1, 12: 0}


def test_effects_equal_scoring_without_the_feature(spark, small_dir):
    _, prepare, model = training.fit_family_on_all(spark, small_dir, "LogisticRegression")
    requests = read_table(spark, small_dir, "scoring_batches").limit(40).cache()
    found = explanations.explain_requests(requests, prepare, [float(w) for w in model.coefficients],
                                          float(model.intercept)).collect()
    assert len(found) == requests.count() * len(spec.FEATURES)

    def scores(rows):
        return {r.request_id: r.probability[1] for r in model.transform(prepare.transform(rows)).collect()}
    whole = scores(requests)
    for feature in ("chol", "cp"):
        without = scores(requests.selectExpr("*").drop(feature).selectExpr("*", f"cast(null as double) as {feature}"))
        for r in (r for r in found if r.feature == feature):
            assert r.probability_disease == pytest.approx(whole[r.request_id])
            assert r.probability_without == pytest.approx(without[r.request_id])
            assert r.value is not None or r.effect == 0
    for request in whole:
        ranked = sorted((r for r in found if r.request_id == request), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, 11))
        keys = [(-abs(r.effect), spec.FEATURES.index(r.feature)) for r in ranked]
        assert keys == sorted(keys)
