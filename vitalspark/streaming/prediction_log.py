"""Stream the columnar prediction log into a deduplicated, date-partitioned
table, and keep daily balanced accuracy per model version up to date.

Rows appended twice by retries share a ``row_id``; a micro-batch appends only
rows whose id is not in the table yet (an anti-join pruned to the dates the
batch touches), so replays and restarts add nothing twice and late batches
are kept however late they are.  Daily accuracy is recomputed, for the days
a batch touches only, from the deduplicated table and appended under the
batch number; readers take each day's latest batch.  This stays exact under
replays without any streaming state, and no file is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions import metrics as M
from vitalspark.functions.columns import model_version_or_default, utc_date
from vitalspark.session import new_work_dir
from vitalspark.sinks import append_new_rows
from vitalspark.sources.tables import table_path
from vitalspark.streaming.common import read_stream, run_to_end, start

LOG_COLUMNS = ["batch_id", "ts", "log_date", "model_version", "context", "n_features", "row_id",
               "prediction", "probability", "label"]


def ingest_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    append_new_rows(spark, batch.select(*LOG_COLUMNS).dropDuplicates(["row_id"]), table, ["row_id"], "log_date")


def daily_accuracy(rows: DataFrame) -> DataFrame:
    """Labelled rows per (UTC day, model version) and balanced accuracy."""
    labelled = rows.filter(F.col("label").isNotNull())
    agg = labelled.groupBy(utc_date("ts").alias("day"), model_version_or_default().alias("model_version")).agg(
        F.count(F.lit(1)).alias("n_labelled"), *M.confusion_counts())
    return agg.select("day", "model_version", "n_labelled", M.balanced_accuracy().alias("balanced_accuracy"))


def refresh_days(spark: SparkSession, table: str, days: list, out: str, batch_id: int) -> None:
    """Recompute the given days from the deduplicated table and append them
    under this batch's number; readers keep each day's latest batch."""
    if not days:
        return
    rows = spark.read.parquet(table).filter(F.col("log_date").isin(days))
    daily_accuracy(rows).withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(out)


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    """The daily accuracy table: each (day, version) from its latest batch.
    The table holds one row per day, version and batch, so this window is
    over a small table."""
    latest = Window.partitionBy("day", "model_version").orderBy(F.col("batch").desc())
    return (spark.read.parquet(out).withColumn("_rn", F.row_number().over(latest))
            .filter(F.col("_rn") == 1).select("day", "model_version", "n_labelled", "balanced_accuracy"))


def stream_prediction_log(spark: SparkSession, source: str, work_dir: str, with_daily: bool = False,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    table, daily = f"{work_dir}/prediction_log", f"{work_dir}/daily_accuracy"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, table)
        if with_daily:
            days = [r.log_date for r in batch.select("log_date").distinct().collect()]
            refresh_days(spark, table, days, daily, batch_id)

    query = start(read_stream(spark, source, max_files_per_trigger), handle, f"{work_dir}/checkpoint", available_now)
    return query, table, daily


def streaming_prediction_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the prediction log into the deduplicated table and return it."""
    work = new_work_dir(spark, "streaming_prediction_log_ingest")
    query, table, _ = stream_prediction_log(spark, table_path(folder, "prediction_log"), work)
    run_to_end(query)
    return spark.read.parquet(table).select(*LOG_COLUMNS)


def streaming_daily_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the prediction log and return the daily accuracy table."""
    work = new_work_dir(spark, "streaming_daily_accuracy")
    query, _, daily = stream_prediction_log(spark, table_path(folder, "prediction_log"), work, with_daily=True)
    run_to_end(query)
    return read_daily(spark, daily)


# The deduplicated log and the daily accuracy, restated in SQL over a view
# named ``prediction_log``.
DISTINCT_PREDICTION_LOG_SQL = """
SELECT DISTINCT batch_id, ts, log_date, model_version, context, n_features, row_id, prediction, probability, label
FROM prediction_log
"""

DAILY_ACCURACY_SQL = """
WITH r AS (SELECT DISTINCT row_id, ts, model_version, label, prediction FROM prediction_log WHERE label IS NOT NULL),
c AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, coalesce(model_version, '1.0') AS model_version,
             count(*) AS n_labelled,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
      FROM r GROUP BY 1, 2)
SELECT day, model_version, n_labelled,
       CASE WHEN tn + fp > 0 OR fn + tp > 0 THEN
         (coalesce(tn / nullif(tn + fp, 0), 0.0) + coalesce(tp / nullif(fn + tp, 0), 0.0))
         / ((CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END) + (CASE WHEN fn + tp > 0 THEN 1 ELSE 0 END))
       END AS balanced_accuracy
FROM c
"""
