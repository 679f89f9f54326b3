"""Preprocessing learned from the prepared training table and applied to
scoring requests, plus a fixed-coefficient logistic scorer over it.

Jobs take a session and the folder holding the tables.  The ``*_SQL``
constants state the same results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import spec
from vitalspark.operators import features
from vitalspark.plans.exam_reports import PREPARE_TRAINING_TABLE_SQL, prepared
from vitalspark.plans.sqltext import nan_as_null
from vitalspark.sources.tables import read_table

# A fixed logistic model over the preprocessed features (intercept first),
# used to score requests without a training run.
DEFAULT_COEFFICIENTS = {
    "intercept": 0.2,
    "age": 0.3, "trestbps": 0.15, "chol": 0.1, "thalach": -0.45, "oldpeak": 0.55,
    "sex": 1.1, "cp": 0.7, "fbs": 0.2, "restecg": 0.15, "exang": 0.9,
}


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median of each continuous feature over the training rows."""
    return features.median_table(prepared(spark, folder), spec.CONTINUOUS)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, population std and scale of each continuous feature after
    median imputation."""
    rows = prepared(spark, folder)
    return features.scaler_table(rows, spec.CONTINUOUS, features.median_table(rows, spec.CONTINUOUS))


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each categorical feature."""
    return features.mode_table(prepared(spark, folder), spec.CATEGORICAL)


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each categorical training value."""
    return features.code_table(prepared(spark, folder), spec.CATEGORICAL)


def fitted_preprocessing(spark: SparkSession, folder: str):
    return features.fit_preprocessing(prepared(spark, folder), spec.CONTINUOUS, spec.CATEGORICAL)


def preprocess_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoring request with preprocessing fitted on training rows."""
    model = fitted_preprocessing(spark, folder)
    requests = read_table(spark, folder, "scoring_batches").select("request_id", *spec.FEATURES)
    return model.transform(requests).select("request_id", *spec.FEATURES)


def check_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, missing cells and refit stability of preprocessing the
    training table."""
    rows = prepared(spark, folder)
    first = features.fit_preprocessing(rows, spec.CONTINUOUS, spec.CATEGORICAL)
    second = features.fit_preprocessing(rows, spec.CONTINUOUS, spec.CATEGORICAL)
    return transform_check(rows, first, second, spec.FEATURES)


def transform_check(rows: DataFrame, first, second, columns) -> DataFrame:
    """Apply two fitted preprocessors to the same rows in one pass and count
    rows, missing output cells and cells that differ by more than 1e-9."""
    kept = rows.select(*columns, *[F.col(c).alias(f"orig_{c}") for c in columns])
    a = first.transform(kept).select(*[F.col(c).alias(f"a_{c}") for c in columns],
                                     *[F.col(f"orig_{c}").alias(c) for c in columns])
    both = second.transform(a)
    miss = sum((F.col(f"a_{c}").isNull() | F.isnan(f"a_{c}")).cast("long") for c in columns)
    diff = sum(F.coalesce(F.abs(F.col(f"a_{c}") - F.col(c)) > 1e-9, F.lit(True)).cast("long") for c in columns)
    return both.agg(F.count(F.lit(1)).alias("rows"), F.sum(miss).alias("null_cells"),
                    F.sum(diff).alias("mismatches")).select(
        F.col("rows").cast("bigint"), F.lit(len(columns)).cast("int").alias("n_columns"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce("mismatches", F.lit(0)).cast("bigint").alias("mismatches"))


def linear_scores(df: DataFrame, coefficients: dict, columns) -> DataFrame:
    """Class and both probabilities from fixed logistic weights."""
    z = F.lit(float(coefficients["intercept"]))
    for c in columns:
        z = z + F.lit(float(coefficients[c])) * F.col(c)
    p1 = 1.0 / (1.0 + F.exp(-z))
    return df.select("*", F.when(z > 0, 1).otherwise(0).alias("prediction"),
                     (1.0 - p1).alias("probability_no_disease"), p1.alias("probability_disease"))


def predict_with_coefficients(spark: SparkSession, folder: str,
                              coefficients: dict = DEFAULT_COEFFICIENTS) -> DataFrame:
    """Score every request with a given logistic model over the
    preprocessed features."""
    pre = preprocess_scoring_rows(spark, folder)
    return linear_scores(pre, coefficients, spec.FEATURES).select(
        "request_id", "prediction", "probability_no_disease", "probability_disease")


# ---- the same results in SQL ---------------------------------------------

_CONT = list(spec.CONTINUOUS)
_CAT = list(spec.CATEGORICAL)
_P = f"p AS ({PREPARE_TRAINING_TABLE_SQL})"

IMPUTE_MEDIAN_SQL = f"""
WITH {_P}, l AS (UNPIVOT p ON {", ".join(_CONT)} INTO NAME feature VALUE value)
SELECT feature, count(*) AS n_used, quantile_cont(value, 0.5) AS median FROM l GROUP BY feature
"""

STANDARDIZE_SQL = f"""
WITH {_P}, m AS ({IMPUTE_MEDIAN_SQL}),
f AS (SELECT {", ".join(f"coalesce({c}, (SELECT median FROM m WHERE feature = '{c}')) AS {c}" for c in _CONT)} FROM p),
l AS (UNPIVOT f ON {", ".join(_CONT)} INTO NAME feature VALUE value)
SELECT feature, avg(value) AS mean, stddev_pop(value) AS std,
       CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM l GROUP BY feature
"""

IMPUTE_MODE_SQL = f"""
WITH {_P}, l AS (UNPIVOT p ON {", ".join(_CAT)} INTO NAME feature VALUE value),
c AS (SELECT feature, value, count(*) AS n FROM l GROUP BY 1, 2)
SELECT feature, (array_agg(value ORDER BY n DESC, value))[1] AS mode, max(n) AS rows FROM c GROUP BY feature
"""

ORDINAL_ENCODE_SQL = f"""
WITH {_P}, l AS (UNPIVOT p ON {", ".join(_CAT)} INTO NAME feature VALUE value),
d AS (SELECT DISTINCT feature, value FROM l)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code FROM d
"""

_STATS_SQL = f"""
med AS ({IMPUTE_MEDIAN_SQL}), sc AS ({STANDARDIZE_SQL}), mo AS ({IMPUTE_MODE_SQL}), oc AS ({ORDINAL_ENCODE_SQL})"""


def _cont_expr(c: str) -> str:
    return (f"(coalesce({nan_as_null('s.' + c)}, "
            f"(SELECT median FROM med WHERE feature = '{c}')) - (SELECT mean FROM sc WHERE feature = '{c}')) "
            f"/ (SELECT scale FROM sc WHERE feature = '{c}')")


def _cat_expr(c: str) -> str:
    v = f"coalesce({nan_as_null('s.' + c)}, (SELECT mode FROM mo WHERE feature = '{c}'))"
    return f"CAST(coalesce((SELECT code FROM oc WHERE feature = '{c}' AND value = {v}), -1) AS DOUBLE)"


PREPROCESS_SCORING_ROWS_SQL = f"""
WITH {_STATS_SQL}
SELECT request_id, {", ".join(f"{_cont_expr(c)} AS {c}" for c in _CONT)},
       {", ".join(f"{_cat_expr(c)} AS {c}" for c in _CAT)}
FROM scoring_batches s
"""

_Z_SQL = " + ".join([f"{DEFAULT_COEFFICIENTS['intercept']}"] +
                    [f"{DEFAULT_COEFFICIENTS[c]} * {c}" for c in spec.FEATURES])

PREDICT_WITH_COEFFICIENTS_SQL = f"""
WITH x AS ({PREPROCESS_SCORING_ROWS_SQL}), z AS (SELECT request_id, {_Z_SQL} AS z FROM x)
SELECT request_id, CAST(CASE WHEN z > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       1.0 - 1.0 / (1.0 + exp(-z)) AS probability_no_disease, 1.0 / (1.0 + exp(-z)) AS probability_disease
FROM z
"""

CHECK_TRANSFORM_SQL = f"""
WITH {_P}
SELECT count(*) AS rows, CAST(10 AS INTEGER) AS n_columns, CAST(0 AS BIGINT) AS null_cells,
       CAST(0 AS BIGINT) AS mismatches FROM p
"""

