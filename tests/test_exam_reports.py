import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, run_sql
from vitalspark.plans import exam_reports as X

CASES = [
    (X.prepare_training_table, X.PREPARE_TRAINING_TABLE_SQL, None),
    (X.missing_profile, X.MISSING_PROFILE_SQL, ["column_name"]),
    (X.sparse_columns, X.SPARSE_COLUMNS_SQL, ["column_name"]),
    (X.duplicate_count, X.DUPLICATE_COUNT_SQL, None),
    (X.value_counts, X.VALUE_COUNTS_SQL, ["column_name", "value"]),
    (X.site_missing_profile, X.SITE_MISSING_PROFILE_SQL, ["site_code", "column_name"]),
    (X.label_rate_by_site, X.LABEL_RATE_BY_SITE_SQL, ["site_code"]),
    (X.class_balance, X.CLASS_BALANCE_SQL, ["label"]),
    (X.describe_numeric, X.DESCRIBE_NUMERIC_SQL, ["feature"]),
    (X.iqr_outliers, X.IQR_OUTLIERS_SQL, ["feature"]),
    (X.category_label_counts, X.CATEGORY_LABEL_COUNTS_SQL, ["feature", "value", "label"]),
    (X.correlation_matrix, X.CORRELATION_MATRIX_SQL, ["var_a", "var_b"]),
    (X.range_summary, X.RANGE_SUMMARY_SQL, ["feature"]),
    (X.histogram_by_label, X.HISTOGRAM_BY_LABEL_SQL, ["feature", "label", "bin"]),
    (X.kde_by_label, X.KDE_BY_LABEL_SQL, ["feature", "label", "point"]),
    (X.box_stats, X.BOX_STATS_SQL, ["feature", "grp"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_exam_report_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql, key=key, rel=1e-7, abs_=1e-9)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    got = {r.column_name: r.distinct_approx for r in X.approx_distinct_counts(spark, odd_dir).collect()}
    cols = ["exam_id", "site_code", "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach",
            "exang", "oldpeak", "slope", "ca", "thal", "target", "measured_at", "loaded_at"]
    assert sorted(got) == sorted(cols)
    for c in cols:
        expr = f"count(DISTINCT CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c not in (
            "exam_id", "site_code", "measured_at", "loaded_at") else f"count(DISTINCT {c})"
        exact = int(run_sql(odd_dir, f"SELECT {expr} AS n FROM exam_records")["n"][0])
        assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


def _sorted_values(folder, feature):
    df = run_sql(folder, f"WITH p AS ({X.PREPARE_TRAINING_TABLE_SQL}) SELECT {feature} AS v FROM p "
                         f"WHERE {feature} IS NOT NULL ORDER BY v")
    return list(df["v"])


def _rank_ok(values, v, target_rank, tol):
    import bisect
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    # some copy of v holds a rank within the tolerance
    return v in values and lo - tol <= target_rank <= hi + tol


def test_approx_quantiles_rank_error(spark, mid_dir):
    rows = X.approx_feature_quantiles(spark, mid_dir).collect()
    assert len(rows) == 5 * 7
    cache = {}
    for r in rows:
        vals = cache.setdefault(r.feature, _sorted_values(mid_dir, r.feature))
        assert r.n == len(vals)
        assert _rank_ok(vals, r.value, r.p * r.n, 0.01 * r.n), r


def test_approx_iqr_outliers_exact_counts(spark, mid_dir):
    for r in X.approx_iqr_outliers(spark, mid_dir).collect():
        vals = _sorted_values(mid_dir, r.feature)
        n = len(vals)
        assert _rank_ok(vals, r.q1, 0.25 * n, 0.005 * n)
        assert _rank_ok(vals, r.q3, 0.75 * n, 0.005 * n)
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
        assert r.n_outliers == sum(1 for v in vals if v < r.lower or v > r.upper)
