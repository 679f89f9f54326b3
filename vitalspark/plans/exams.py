"""Current exam versions, the stratified split and cross-validation folds.

Jobs take a session and the folder holding the tables.  The ``*_SQL``
constants state the same results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import spec
from vitalspark.functions.columns import binarize
from vitalspark.operators import sampling, versions
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table


def labelled_current_exams(exams: DataFrame) -> DataFrame:
    """``exam_id, label`` of each exam's current version (NULL target is 0)."""
    return versions.current_exams(exams).select("exam_id", binarize(spec.TARGET).alias(spec.LABEL))


def upsert_current_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every delivered exam version into a current table keyed by
    exam_id and return that table.

    The table lives in a fresh folder under the shared checkpoint root;
    merging appends only versions the table does not hold yet.
    """
    work = new_work_dir(spark, "current_exams")
    table = versions.CurrentTable(spark, f"{work}/table")
    table.merge(read_table(spark, folder, "exam_records").select(*versions.exam_columns()))
    return table.read().select(*versions.exam_columns())


def stratified_split(spark: SparkSession, folder: str, seed: int = spec.SEED) -> DataFrame:
    """Seeded 80/20 train-test split of current exams with exact class counts."""
    rows = labelled_current_exams(read_table(spark, folder, "exam_records"))
    return sampling.stratified_split(rows, "exam_id", spec.LABEL, spec.TEST_FRACTION, seed).select(
        "exam_id", spec.LABEL, "split")


def stratified_folds(spark: SparkSession, folder: str, seed: int = spec.SEED) -> DataFrame:
    """Five folds of current exams, balanced within each class."""
    rows = labelled_current_exams(read_table(spark, folder, "exam_records"))
    return sampling.stratified_folds(rows, "exam_id", spec.LABEL, spec.FOLDS, seed).select(
        "exam_id", spec.LABEL, "fold")


def split_summary(spark: SparkSession, folder: str, seed: int = spec.SEED) -> DataFrame:
    """Rows, class counts and label mean of the train and test splits."""
    split = stratified_split(spark, folder, seed)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(spec.LABEL) == 0).alias("n_neg"),
        F.count_if(F.col(spec.LABEL) == 1).alias("n_pos")).withColumn(
        "label_mean", F.col("n_pos") / F.col("rows"))


_CURRENT_SQL = """
  SELECT * FROM exam_records
  QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY loaded_at DESC) = 1"""

UPSERT_CURRENT_EXAMS_SQL = f"""
WITH cur AS ({_CURRENT_SQL})
SELECT exam_id, site_code, {", ".join(spec.RAW_MEASUREMENTS)}, measured_at, loaded_at FROM cur
"""

SPLIT_SUMMARY_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
c AS (SELECT CASE WHEN target > 0 THEN 1 ELSE 0 END AS label, count(*) AS n_c FROM cur GROUP BY 1),
tot AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS t FROM c),
b AS (SELECT label, n_c, (t * n_c) // n AS base, (t * n_c) % n AS rem, t FROM c, tot),
r AS (SELECT *, t - sum(base) OVER () AS leftover,
             row_number() OVER (ORDER BY rem DESC, label DESC) - 1 AS pos FROM b),
q AS (SELECT label, n_c, base + CASE WHEN pos < leftover THEN 1 ELSE 0 END AS quota FROM r),
s AS (SELECT 'test' AS split, label, quota AS k FROM q UNION ALL SELECT 'train', label, n_c - quota FROM q)
SELECT split, CAST(sum(k) AS BIGINT) AS rows,
       CAST(coalesce(sum(k) FILTER (WHERE label = 0), 0) AS BIGINT) AS n_neg,
       CAST(coalesce(sum(k) FILTER (WHERE label = 1), 0) AS BIGINT) AS n_pos,
       coalesce(sum(k) FILTER (WHERE label = 1), 0) / sum(k) AS label_mean
FROM s GROUP BY split
"""
