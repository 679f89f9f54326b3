"""Reports over the log of training runs, which holds one row per logged value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import nan_to_null
from vitalspark.sources.tables import read_table

METRICS = ("balanced_accuracy", "precision", "recall", "f1_score", "cv_balanced_accuracy_mean", "cv_precision_mean",
           "cv_recall_mean", "cv_f1_score_mean")


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """One record per training run: its start, names, parameters, metrics and
    confusion matrix.

    The last logged value of a key holds, even a null one; copies of an entry
    change nothing.  Unfinished runs have a record with nulls."""
    rows = read_table(spark, folder, "run_log")
    value = F.struct("entry_id", "text", nan_to_null("number").alias("number"))
    last = rows.groupBy("run_id", "kind", "key").agg(
        F.max(value).alias("last"), F.min("logged_at").alias("first_logged"))

    def logged(kind: str, key: str, field: str):
        return F.max(F.when((F.col("kind") == kind) & (F.col("key") == key), F.col(f"last.{field}")))

    params = F.collect_list(F.when(F.col("kind") == "param", F.struct("key", F.col("last.text").alias("value"))))
    matrix = logged("artifact", "confusion_matrix", "text")
    whole = r"^\s*\[\s*\[\s*-?\d+\s*,\s*-?\d+\s*\]\s*,\s*\[\s*-?\d+\s*,\s*-?\d+\s*\]\s*\]\s*$"
    return last.groupBy("run_id").agg(
        F.min("first_logged").alias("started_at"), logged("tag", "run_name", "text").alias("run_name"),
        logged("tag", "model_family", "text").alias("model_family"),
        F.coalesce(logged("tag", "tuned", "text") == "True", F.lit(False)).alias("tuned"),
        F.array_sort(params).alias("params"), *[logged("metric", m, "number").alias(m) for m in METRICS],
        matrix.alias("matrix")).select(
        "run_id", "started_at", "run_name", "model_family", "tuned", "params", *METRICS,
        F.from_json(F.when(F.col("matrix").rlike(whole), F.col("matrix")), "array<array<bigint>>").alias("confusion"))


RUN_HISTORY_SQL = """
with last as (
    select run_id, kind, key, arg_max(struct_pack(t := text, n := case when isnan(number) then null else number end), entry_id) as v
    from run_log group by all)
select run_id, (select min(logged_at) from run_log r where r.run_id = last.run_id) as started_at,
       max(v.t) filter (where kind = 'tag' and key = 'run_name') as run_name,
       max(v.t) filter (where kind = 'tag' and key = 'model_family') as model_family,
       coalesce(max(v.t) filter (where kind = 'tag' and key = 'tuned') = 'True', false) as tuned,
       max(v.n) filter (where kind = 'metric' and key = 'balanced_accuracy') as balanced_accuracy,
       max(v.n) filter (where kind = 'metric' and key = 'recall') as recall,
       count(*) filter (where kind = 'param') as n_params
from last group by run_id
"""
