import pytest
from pyspark.sql import functions as F

from vitalspark.functions import metrics as M
from vitalspark.functions.columns import round_half_even, utc_date
from vitalspark.operators import prepare, profile, quantiles
from vitalspark.sources.files import as_requests

RAW = ("site_code string, " + ", ".join(f"{c} double" for c in
       ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak",
        "slope", "ca", "thal", "target"]))


def _exam(site, target, slope=None, age=50.0):
    # made-up exam: fixed measurements, varying site, slope, age and severity
    return (site, age, 1.0, 2.0, 130.0, 240.0, 0.0, 1.0, 150.0, 0.0, 1.0, slope, None, None, target)


def test_dedupe_before_dropping_and_binarizing(spark):
    rows = [_exam("a", 2.0), _exam("a", 2.0), _exam("b", 2.0), _exam("a", 2.0, slope=1.0),
            _exam("a", 3.0), _exam("a", None, age=float("nan")), _exam("a", None, age=None)]
    out = prepare.training_table(spark.createDataFrame(rows, RAW)).collect()
    # the exact repeat goes; site, slope and raw severity differences stay; NaN equals NULL
    assert len(out) == 5
    assert sorted(r.label for r in out) == [0, 1, 1, 1, 1]


def test_missing_feature_column_is_named(spark):
    df = spark.createDataFrame([_exam("a", 1.0)], RAW).drop("chol", "exang")
    with pytest.raises(ValueError, match="chol.*exang"):
        prepare.training_table(df)


def test_quartiles_interpolate_and_ignore_partitioning(spark):
    df = spark.createDataFrame([(float(v),) for v in (4, 1, 3, 2)], "x double")
    for d in (df, df.repartition(3)):
        counts = quantiles.value_counts(quantiles.long_values(d, ["x"]), ["feature"])
        q = quantiles.quantiles_wide(counts, ["feature"], {"q1": 0.25, "q2": 0.5, "q3": 0.75}, buckets=2).first()
        assert (q.q1, q.q2, q.q3, q.n) == (1.75, 2.5, 3.25, 4)


def test_exact_quantiles_on_many_buckets(spark):
    import numpy as np
    values = np.random.default_rng(5).integers(0, 500, 3000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    counts = quantiles.value_counts(quantiles.long_values(df, ["x"]), ["feature"])
    ps = [0.0, 0.1, 0.33, 0.5, 0.9, 1.0]
    got = {r.p: r.quantile for r in quantiles.exact_quantiles(counts, ["feature"], ps, buckets=16).collect()}
    for p in ps:
        assert got[p] == pytest.approx(float(np.quantile(values, p)))


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.var_a, r.var_b): r.corr for r in profile.correlation_long(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("b", "b")] is None and rows[("a", "a")] == pytest.approx(1.0)


def test_metrics_with_no_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0), (1, 0), (0, 0)], "label int, prediction int")
    r = M.with_binary_metrics(df.agg(*M.confusion_counts())).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
    assert r.balanced_accuracy == pytest.approx(0.5)
    one_class = M.with_binary_metrics(df.filter("label = 1").agg(*M.confusion_counts())).first()
    assert one_class.balanced_accuracy == 0.0


def test_rounding_half_to_even_and_utc_dates(spark):
    import datetime as dt
    df = spark.createDataFrame([(0.125, dt.datetime(2025, 3, 1, 23, 30))], "x double, ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = df.select(round_half_even("x", 2).alias("r"), utc_date(F.lit(
            dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc))).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.r == 0.12 and r.d == dt.date(2025, 3, 1)


def test_features_without_values_keep_their_rows(spark):
    rows = spark.createDataFrame([(1.0, None), (2.0, float("nan"))], "age double, chol double")
    described = {r.feature: r for r in profile.describe_numeric(rows, ["age", "chol"]).collect()}
    assert (described["age"]["count"], described["chol"]["count"], described["chol"]["mean"]) == (2, 0, None)
    for job in (profile.iqr_outliers, profile.approx_iqr_outliers):
        found = {r.feature: r for r in job(rows, ["age", "chol"]).collect()}
        assert (found["chol"].q1, found["chol"].n_outliers) == (None, 0)


def test_requests_of_two_runs_have_different_ids(spark):
    rows = spark.range(50).select(F.col("id").cast("double").alias("age"))
    both = as_requests(rows, "a.csv").union(as_requests(rows, "a.csv"))
    assert both.select("request_id").distinct().count() == 100
