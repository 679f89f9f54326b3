import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, run_sql
from vitalspark.operators import sampling, versions
from vitalspark.plans import exams as X
from vitalspark.plans import requests as R


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_upsert_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(X.upsert_current_exams(spark, folder), folder, X.UPSERT_CURRENT_EXAMS_SQL,
                       key=["exam_id"])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_split_summary_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(X.split_summary(spark, folder), folder, X.SPLIT_SUMMARY_SQL, key=["split"])


@pytest.mark.parametrize("job,sql", [(R.validate_ranges, R.VALIDATE_RANGES_SQL),
                                     (R.quarantine_out_of_range_requests, R.QUARANTINE_OUT_OF_RANGE_REQUESTS_SQL)])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_request_checks_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_merges_in_batches_are_order_free_and_idempotent(spark, odd_dir, tmp_path):
    rows = spark.read.parquet(f"{odd_dir}/exam_records.parquet").select(*versions.exam_columns())
    want = {r.exam_id: tuple(r) for r in versions.current_exams(rows).collect()}
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=7)
    table = versions.CurrentTable(spark, str(tmp_path / "t"), buckets=8)
    for i, part in enumerate([parts[2], parts[0], parts[1], parts[0]]):  # the last one is a re-run
        table.merge(part)
    got = {r.exam_id: tuple(r) for r in table.read().select(*versions.exam_columns()).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert all((a == b) or (isinstance(a, float) and math.isnan(a) and math.isnan(b))
                   for a, b in zip(got[k], v)), k


def test_later_version_wins_even_with_more_nulls(spark, tmp_path):
    import datetime as dt
    cols = versions.exam_columns()
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    base = [None] * 14
    old = (1, "s1", *([50.0] + base[1:]), t0, t0)
    new = (1, "s1", *base, t0, t1)
    schema = ("exam_id long, site_code string, " + ", ".join(f"{c} double" for c in cols[2:16])
              + ", measured_at timestamp, loaded_at timestamp")
    df = spark.createDataFrame([new, old, old], schema)
    out = versions.current_exams(df).collect()
    assert len(out) == 1 and out[0].age is None and out[0].loaded_at == t1


def test_split_counts_and_partition_independence(spark, mid_dir):
    a = X.stratified_split(spark, mid_dir)
    rows = X.labelled_current_exams(spark.read.parquet(f"{mid_dir}/exam_records.parquet"))
    shuffled = sampling.stratified_split(rows.repartition(13, "label").orderBy(F.rand(3)),
                                         "exam_id", "label", 0.2, 42)
    x = {r.exam_id: r.split for r in a.collect()}
    y = {r.exam_id: r.split for r in shuffled.collect()}
    assert x == y
    other = {r.exam_id: r.split for r in X.stratified_split(spark, mid_dir, seed=7).collect()}
    assert other != x
    n = len(x)
    assert sum(1 for v in x.values() if v == "test") == math.ceil(n / 5)


def test_quotas_are_exact_for_small_tables(spark):
    # 410 negatives and 508 positives: 184 test rows, 82 + 102
    df = spark.createDataFrame([(i, 0 if i < 410 else 1) for i in range(918)], "k long, label int")
    q = {r.label: r.quota for r in sampling.class_quotas(df, "label", 0.2).collect()}
    assert q == {0: 82, 1: 102}
    df15 = spark.createDataFrame([(i, i % 2) for i in range(15)], "k long, label int")
    assert sum(r.quota for r in sampling.class_quotas(df15, "label", 0.2).collect()) == 3


def test_folds_balanced_within_class(spark, mid_dir):
    folds = X.stratified_folds(spark, mid_dir)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r.label == label]
        assert len(s) == 5 and max(s) - min(s) <= 1
    rows = X.labelled_current_exams(spark.read.parquet(f"{mid_dir}/exam_records.parquet"))
    again = sampling.stratified_folds(rows.repartition(7), "exam_id", "label", 5, 42)
    assert {r.exam_id: r.fold for r in folds.collect()} == {r.exam_id: r.fold for r in again.collect()}


def test_perturbation_statistics(spark, mid_dir):
    out = R.perturb_column(spark, mid_dir)
    pdf = out.toPandas()
    raw = run_sql(mid_dir, "SELECT request_id, chol FROM scoring_batches")
    assert len(pdf) == len(raw)
    present = pdf[pdf.chol.notna()]
    assert pdf[pdf.chol.isna()].chol_shifted.isna().all()
    e = present.chol_shifted - present.chol - 30
    m = len(e)
    assert abs(e.mean()) <= 4 * 15 / math.sqrt(m)
    assert abs(e.std(ddof=0) - 15) <= 4 * 15 / math.sqrt(2 * m)
    again = sampling.perturb(spark.read.parquet(f"{mid_dir}/scoring_batches.parquet").repartition(5),
                             "chol", "request_id", out="chol_shifted").select("request_id", "chol_shifted")
    same = dict(zip(pdf.request_id, pdf.chol_shifted))
    for r in again.collect():
        a, b = r.chol_shifted, same[r.request_id]
        assert (a is None and (b is None or math.isnan(b))) or a == b


def test_normal_draws_look_normal(spark):
    df = spark.range(200000).select(sampling.seeded_normal(42, F.col("id")).alias("z"))
    z = df.toPandas().z
    assert abs(z.mean()) < 0.02 and abs(z.std() - 1) < 0.02
    assert abs((z.abs() > 2).mean() - 0.0455) < 0.01
