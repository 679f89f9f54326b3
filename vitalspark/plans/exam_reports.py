"""Profiles of the raw exam table and of the prepared training table.

Jobs take a session and the folder holding the tables.  The ``*_SQL``
constants state the same results in SQL over views named after the tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import spec
from vitalspark.operators import held_out, prepare, profile, versions
from vitalspark.plans.sqltext import is_missing, nan_as_null
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

QUARTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def exam_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exam_records")


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.training_table(exam_records(spark, folder))


# ---- raw exam table ------------------------------------------------------

def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, missing count, missing share and rank of every raw column."""
    return profile.missing_profile(exam_records(spark, folder))


def sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw measurements whose missing share exceeds 30 percent."""
    return profile.sparse_columns(exam_records(spark, folder), spec.RAW_MEASUREMENTS,
                                  spec.SPARSE_THRESHOLD_PCT)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, duplicate rows (same site and measurements) and exact repeats."""
    er = exam_records(spark, folder)
    return profile.duplicate_count(er, ["site_code", *spec.RAW_MEASUREMENTS], er.columns)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw severity value and per site."""
    return profile.value_counts_of(exam_records(spark, folder), spec.TARGET, "site_code")


def site_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share of every raw measurement at every site."""
    return profile.missing_by_group(exam_records(spark, folder), "site_code", spec.RAW_MEASUREMENTS)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-missing values of every raw column."""
    return profile.approx_distinct(exam_records(spark, folder), rsd=0.01)


def label_rate_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each class per site among deduplicated exams."""
    rows = prepare.dedupe_raw(exam_records(spark, folder)).select(
        "site_code", F.when(F.col(spec.TARGET) > 0, 1).otherwise(0).alias("label"))
    return profile.label_rate_by_group(rows, "site_code")


# ---- prepared training table ---------------------------------------------

def prepare_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model-ready table (deduplicated, ten features and a binary
    label) and return what is stored."""
    return stored(prepared(spark, folder), "training_table")


def current_exam_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The model-ready table built from each exam's current version, so that
    corrected measurements train the model.  It is written and returned as
    stored."""
    return stored(prepare.training_table(versions.current_exams(exam_records(spark, folder))), "current_training_table")


def leave_one_site_out(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, how well a model learned from all other sites classifies its
    current exams, to judge whether it can be used at a new hospital."""
    exams = prepare.training_table(versions.current_exams(exam_records(spark, folder)), keep_group=True)
    return held_out.evaluate_without_each(stored(exams, "exams_by_site"), spec.HEART.group, spec.CONTINUOUS, spec.CATEGORICAL)


def stored(table: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_balance(prepared(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(prepared(spark, folder), spec.CONTINUOUS)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.iqr_outliers(prepared(spark, folder), spec.CONTINUOUS)


def category_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_label_counts(prepared(spark, folder), spec.CATEGORICAL)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_long(prepared(spark, folder), [*spec.CONTINUOUS, spec.LABEL])


def histogram_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram_by_label(prepared(spark, folder), spec.CONTINUOUS)


def kde_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return profile.kde_by_label(prepared(spark, folder), spec.CONTINUOUS)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(prepared(spark, folder), spec.CONTINUOUS)


def range_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.range_summary(prepared(spark, folder), spec.VALID_RANGES)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_quantiles(prepared(spark, folder), spec.CONTINUOUS, QUARTILES)


def approx_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_iqr_outliers(prepared(spark, folder), spec.CONTINUOUS)


def profile_training_data(spark: SparkSession, folder: str) -> DataFrame:
    """Exploratory profile of the raw and prepared exam data in long form
    (section, item, metric, value): missing values, duplicates, class
    balance, distributions, outliers, ranges and correlation with the label.
    All parts run in one job over shared scans."""
    raw = exam_records(spark, folder)
    rows = prepared(spark, folder)

    def long(df: DataFrame, section: str, item: str, metrics) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                            for m in metrics])))

    dup = profile.duplicate_count(raw, ["site_code", *spec.RAW_MEASUREMENTS], raw.columns).withColumn(
        "item", F.lit("exam_records"))
    corr = profile.correlation_long(rows, [*spec.CONTINUOUS, spec.LABEL]).filter(
        (F.col("var_b") == spec.LABEL) & (F.col("var_a") != spec.LABEL))
    parts = [
        long(profile.missing_profile(raw), "missing", "column_name", ["missing_count", "missing_pct"]),
        long(dup, "duplicates", "item", ["total_rows", "distinct_rows", "duplicate_rows", "exact_repeats"]),
        long(profile.class_balance(rows), "class_balance", spec.LABEL, ["rows", "pct"]),
        long(profile.describe_numeric(rows, spec.CONTINUOUS), "describe", "feature",
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long(profile.iqr_outliers(rows, spec.CONTINUOUS), "iqr_outliers", "feature",
             ["q1", "q3", "lower", "upper", "n_outliers", "pct"]),
        long(profile.range_summary(rows, spec.VALID_RANGES), "ranges", "feature",
             ["allowed_min", "allowed_max", "observed_min", "observed_max", "n_violations"]),
        long(corr, "correlation_with_label", "var_a", ["n_pairs", "corr"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- the same results in SQL ---------------------------------------------

_nn = nan_as_null
_missing_sql = is_missing


_RAW = list(spec.RAW_MEASUREMENTS)
_CONT = list(spec.CONTINUOUS)
_CAT = list(spec.CATEGORICAL)
_ALL18 = ["exam_id", "site_code", *_RAW, "measured_at", "loaded_at"]
_TYPES18 = {"exam_id": "bigint", "site_code": "string", "measured_at": "timestamp",
            "loaded_at": "timestamp", **{c: "double" for c in _RAW}}

# Prepared training table: distinct raw rows (NaN as NULL), features, label.
PREPARE_TRAINING_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT site_code, {", ".join(f"{_nn(c)} AS {c}" for c in _RAW)} FROM exam_records)
SELECT {", ".join(spec.FEATURES)}, CAST(CASE WHEN target > 0 THEN 1 ELSE 0 END AS INTEGER) AS label FROM d
"""

_P = f"p AS ({PREPARE_TRAINING_TABLE_SQL})"
_LONG = f"l AS (UNPIVOT p ON {', '.join(_CONT)} INTO NAME feature VALUE value)"

MISSING_PROFILE_SQL = f"""
WITH t AS (SELECT count(*) AS total,
  {", ".join(f"count(*) FILTER (WHERE {_missing_sql(c) if _TYPES18[c] == 'double' else c + ' IS NULL'}) AS {c}"
             for c in _ALL18)}
  FROM exam_records),
u AS (UNPIVOT t ON {", ".join(_ALL18)} INTO NAME column_name VALUE missing_count),
ty AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{t}')" for c, t in _TYPES18.items())}) v(column_name, data_type))
SELECT u.column_name, ty.data_type, u.missing_count,
       round_even(100.0 * u.missing_count / u.total, 2) AS missing_pct,
       CAST(row_number() OVER (ORDER BY u.missing_count DESC, ty.data_type, u.column_name) AS INTEGER) AS rank
FROM u JOIN ty USING (column_name)
"""

SPARSE_COLUMNS_SQL = f"""
WITH t AS (SELECT count(*) AS total,
  {", ".join(f"count(*) FILTER (WHERE {_missing_sql(c)}) AS {c}" for c in _RAW)} FROM exam_records),
u AS (UNPIVOT t ON {", ".join(_RAW)} INTO NAME column_name VALUE m)
SELECT column_name, round_even(100.0 * m / total, 2) AS missing_pct, 100.0 * m / total > 30 AS sparse FROM u
"""

DUPLICATE_COUNT_SQL = f"""
WITH c AS (SELECT {", ".join(_nn(c) if _TYPES18[c] == "double" else c for c in _ALL18)} FROM exam_records)
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT site_code, {", ".join(f"{_nn(c)}" for c in _RAW)} FROM exam_records)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT site_code, {", ".join(f"{_nn(c)}" for c in _RAW)} FROM exam_records)) AS duplicate_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS exact_repeats
FROM exam_records
"""

VALUE_COUNTS_SQL = f"""
SELECT 'target' AS column_name, CAST(CAST({_nn("target")} AS BIGINT) AS VARCHAR) AS value, count(*) AS rows
FROM exam_records GROUP BY 2
UNION ALL
SELECT 'site_code', site_code, count(*) FROM exam_records GROUP BY 2
"""

SITE_MISSING_PROFILE_SQL = f"""
WITH t AS (SELECT site_code, count(*) AS rows,
  {", ".join(f"count(*) FILTER (WHERE {_missing_sql(c)}) AS {c}" for c in _RAW)}
  FROM exam_records GROUP BY site_code),
u AS (UNPIVOT t ON {", ".join(_RAW)} INTO NAME column_name VALUE missing)
SELECT site_code, column_name, rows, missing, missing / rows AS missing_share FROM u
"""

LABEL_RATE_BY_SITE_SQL = f"""
WITH d AS (SELECT DISTINCT site_code, {", ".join(f"{_nn(c)} AS {c}" for c in _RAW)} FROM exam_records)
SELECT site_code, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(target > 0, false)) / count(*) AS share_0,
       count(*) FILTER (WHERE target > 0) / count(*) AS share_1
FROM d GROUP BY site_code
"""

CLASS_BALANCE_SQL = f"""
WITH {_P}
SELECT label, count(*) AS rows, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM p GROUP BY label
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH {_P}, {_LONG}
SELECT feature, count(*) AS count, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY feature
"""

IQR_OUTLIERS_SQL = f"""
WITH {_P}, {_LONG},
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY feature),
f AS (SELECT feature, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
o AS (SELECT f.feature, count(*) FILTER (WHERE value < lower OR value > upper) AS n_outliers
      FROM l JOIN f USING (feature) GROUP BY f.feature)
SELECT feature, round_even(q1, 3) AS q1, round_even(q3, 3) AS q3, round_even(iqr, 3) AS iqr,
       round_even(lower, 3) AS lower, round_even(upper, 3) AS upper, n_outliers,
       round_even(100.0 * n_outliers / (SELECT count(*) FROM p), 2) AS pct
FROM f JOIN o USING (feature)
"""

CATEGORY_LABEL_COUNTS_SQL = f"""
WITH {_P}, l AS (UNPIVOT p ON {", ".join(_CAT)} INTO NAME feature VALUE value)
SELECT feature, value, label, count(*) AS rows FROM l GROUP BY feature, value, label
"""

_CORR_VARS = [*_CONT, "label"]
CORRELATION_MATRIX_SQL = f"""
WITH {_P}, v AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CORR_VARS)} FROM p),
pairs AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, regr_count({b}, {a}) AS n, covar_pop({a}, {b}) AS c, "
    f"regr_sxx({b}, {a}) AS sx, regr_syy({b}, {a}) AS sy FROM v"
    for a in _CORR_VARS for b in _CORR_VARS)})
SELECT var_a, var_b, n AS n_pairs,
       CASE WHEN n >= 2 AND sx * sy > 0 THEN c / (sqrt(sx * sy) / n) END AS corr
FROM pairs
"""

RANGE_SUMMARY_SQL = f"""
WITH {_P}
{" UNION ALL ".join(
    f"SELECT {i + 1} AS ord, '{c}' AS feature, CAST({lo} AS DOUBLE) AS allowed_min, CAST({hi} AS DOUBLE) AS allowed_max, "
    f"min({c}) AS observed_min, max({c}) AS observed_max, "
    f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS n_violations FROM p"
    for i, (c, lo, hi) in enumerate(spec.VALID_RANGES))}
"""

HISTOGRAM_BY_LABEL_SQL = f"""
WITH {_P}, l AS (UNPIVOT p ON {", ".join(_CONT)} INTO NAME feature VALUE value),
s AS (SELECT feature, count(*) AS n, min(value) AS vmin, max(value) AS vmax,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY feature),
wd AS (SELECT *, vmax - vmin AS rng,
              (vmax - vmin) / (log2(n) + 1) AS sturges,
              2 * (q3 - q1) * pow(n, -1.0 / 3.0) AS fd FROM s),
b AS (SELECT feature,
             CAST(CASE WHEN rng > 0 THEN greatest(ceil(rng / CASE WHEN fd > 0 THEN least(sturges, fd) ELSE sturges END), 1) ELSE 1 END AS INTEGER) AS nbins,
             CASE WHEN rng > 0 THEN vmin ELSE vmin - 0.5 END AS lo0,
             CASE WHEN rng > 0 THEN vmax ELSE vmax + 0.5 END AS hi_last, rng FROM wd),
b2 AS (SELECT *, CASE WHEN rng > 0 THEN rng / nbins ELSE 1.0 END AS w FROM b),
cnt AS (SELECT l.feature, l.label,
               least(CAST(floor((value - lo0) / w) AS INTEGER), nbins - 1) AS bin, count(*) AS rows
        FROM l JOIN b2 USING (feature) GROUP BY 1, 2, 3),
sz AS (SELECT feature, label, count(*) AS class_n FROM l GROUP BY 1, 2),
grid AS (SELECT feature, lab.label, CAST(g.bin AS INTEGER) AS bin, nbins, lo0, w, hi_last
         FROM b2, (VALUES (0), (1)) lab(label), LATERAL generate_series(0, nbins - 1) g(bin))
SELECT grid.feature, CAST(grid.label AS INTEGER) AS label, grid.bin,
       lo0 + grid.bin * w AS lo,
       CASE WHEN grid.bin = nbins - 1 THEN hi_last ELSE lo0 + (grid.bin + 1) * w END AS hi,
       coalesce(cnt.rows, 0) AS rows,
       coalesce(cnt.rows, 0) / (sz.class_n * w) AS density
FROM grid LEFT JOIN cnt ON grid.feature = cnt.feature AND grid.label = cnt.label AND grid.bin = cnt.bin
LEFT JOIN sz ON grid.feature = sz.feature AND grid.label = sz.label
"""

KDE_BY_LABEL_SQL = f"""
WITH {_P}, l AS (UNPIVOT p ON {", ".join(_CONT)} INTO NAME feature VALUE value),
g AS (SELECT feature, min(value) AS gmin, max(value) AS gmax FROM l GROUP BY feature),
c AS (SELECT feature, label, count(*) AS n, stddev_samp(value) AS s FROM l GROUP BY 1, 2),
bw AS (SELECT c.*, g.gmin, g.gmax, s * pow(n, -0.2) AS b FROM c JOIN g USING (feature) WHERE n >= 2 AND s > 0),
pts AS (SELECT bw.*, CAST(i AS INTEGER) AS point, gmin + i * ((gmax - gmin) / 199) AS x
        FROM bw, generate_series(0, 199) t(i))
SELECT pts.feature, CAST(pts.label AS INTEGER) AS label, point, x,
       sum(exp(-0.5 * ((x - value) / b) * ((x - value) / b))) * (1 / sqrt(2 * pi())) / (n * b) AS density
FROM pts JOIN l ON pts.feature = l.feature AND pts.label = l.label
GROUP BY pts.feature, pts.label, point, x, n, b
"""

BOX_STATS_SQL = f"""
WITH {_P}, l0 AS (UNPIVOT p ON {", ".join(_CONT)} INTO NAME feature VALUE value),
l AS (SELECT feature, CAST(label AS VARCHAR) AS grp, value FROM l0
      UNION ALL SELECT feature, 'all', value FROM l0),
q AS (SELECT feature, grp, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT f.feature, f.grp, q1, median, q3,
       min(value) FILTER (WHERE value >= flo) AS whisker_low,
       max(value) FILTER (WHERE value <= fhi) AS whisker_high,
       count(*) FILTER (WHERE value < flo OR value > fhi) AS n_outliers
FROM f JOIN l ON f.feature = l.feature AND f.grp = l.grp
GROUP BY f.feature, f.grp, q1, median, q3
"""
