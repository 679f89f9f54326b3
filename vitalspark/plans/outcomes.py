"""Accuracy of logged batches as diagnoses get confirmed.

Scoring runs append to one lasting inference log.  Its predictions are compared
with the outcomes known today, so a later run also counts diagnoses that arrived
or changed since, for batches of all earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import spec
from vitalspark.functions import metrics as M
from vitalspark.functions.columns import binarize, nan_to_null
from vitalspark.operators.quantiles import global_row_number
from vitalspark.plans.scoring import score_batches, train_scoring_model
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table


def confirmed_labels(outcomes: DataFrame) -> DataFrame:
    """``request_id`` and ``label`` by each request's latest outcome.  A latest
    outcome without severity withdraws the earlier ones."""
    latest = outcomes.groupBy("request_id").agg(
        F.max_by("severity", F.struct("recorded_at", "outcome_id")).alias("severity"))
    return latest.where(nan_to_null("severity").isNotNull()).select("request_id", binarize("severity").alias("label"))


def accuracy_history(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every batch of an inference log in time order, with its metrics over the
    requests that have a confirmed diagnosis; without any they are null."""
    rows = log.select("batch_id", "ts", F.col("row_id").alias("request_id"), "prediction").join(
        confirmed_labels(outcomes), "request_id", "left")
    batches = M.with_binary_metrics(rows.groupBy("batch_id").agg(
        F.min("ts").alias("started_at"), F.count("*").alias("n_rows"), F.count("label").alias("n_confirmed"),
        F.count_if(F.col("label") == 1).alias("n_pos"), *M.confusion_counts()))
    numbered = global_row_number(batches.withColumn("_t", F.unix_micros("started_at")), "_t", ["started_at", "batch_id"])
    return numbered.select(
        F.col("seq").cast("bigint"), "batch_id", "started_at", "n_rows", "n_confirmed", "n_pos",
        *[F.when(F.col("n_confirmed") > 0, F.col(m)).alias(m) for m in ("balanced_accuracy", "precision", "recall", "f1")],
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion"))


def score_and_review(spark: SparkSession, model_path: str, requests: DataFrame, outcomes: DataFrame,
                     log_path: str) -> DataFrame:
    """Score requests without their diagnoses, add them to the lasting log once
    and return the accuracy history of the whole log."""
    score_batches(spark, model_path, requests.drop(spec.TARGET), log_path)
    return accuracy_history(spark.read.parquet(log_path), outcomes)


def outcome_accuracy_history(spark: SparkSession, folder: str) -> DataFrame:
    """The accuracy history after scoring every request with a model saved from
    the training table."""
    work = new_work_dir(spark, "outcome_history")
    model_path = train_scoring_model(spark, folder, f"{work}/model")
    return score_and_review(spark, model_path, read_table(spark, folder, "scoring_batches"),
                            read_table(spark, folder, "outcomes"), f"{work}/prediction_log")
