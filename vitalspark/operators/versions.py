"""Keeping one current version per key.

Deliveries may repeat rows or correct earlier ones; the version with the
latest load time wins.  Rows that share the key and load time are identical
copies, so any of them is the answer, and merging is idempotent and
independent of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.operators.prepare import require_columns
from vitalspark.sinks import append_new_rows, path_exists
from vitalspark.spec import RAW_MEASUREMENTS


def exam_columns() -> list[str]:
    return ["exam_id", "site_code", *RAW_MEASUREMENTS, "measured_at", "loaded_at"]


def latest_versions(rows: DataFrame, key: str = "exam_id", order: str = "loaded_at") -> DataFrame:
    """The row with the latest ``order`` value per ``key``.

    ``row_number() = 1`` lets the optimizer insert a per-partition top-1
    before the shuffle, so repeated deliveries of one key are reduced early.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_versions(current: DataFrame, delivery: DataFrame, key: str = "exam_id",
                   order: str = "loaded_at") -> DataFrame:
    """Current table after applying a delivery (lazy)."""
    return latest_versions(current.unionByName(delivery.select(*current.columns)), key, order)


class CurrentTable:
    """A Parquet table that answers with one current row per key.

    Deliveries are appended, never rewritten: a merge appends the delivery's
    latest version of each key that the table does not already hold (an
    anti-join on key and load time, limited by partition pruning to the hash
    buckets the delivery touches).  Reading keeps the latest version per key.
    Re-running a delivery therefore adds nothing, order does not matter, and
    no stored file is ever replaced or deleted.  ``compact`` writes a new
    snapshot folder holding only current rows when the history grows.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "exam_id",
                 order: str = "loaded_at", buckets: int = 64):
        self.spark, self.path, self.key, self.order, self.buckets = spark, path.rstrip("/"), key, order, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        history = self.spark.read.parquet(self.path)
        return latest_versions(history, self.key, self.order).drop("bucket")

    def merge(self, delivery: DataFrame) -> None:
        """Apply a delivery."""
        require_columns(delivery, [self.key, self.order])
        incoming = latest_versions(delivery, self.key, self.order).withColumn("bucket", self._bucket())
        append_new_rows(self.spark, incoming, self.path, [self.key, self.order], "bucket")

    def compact(self, target: str) -> "CurrentTable":
        """Write the current rows as a new table at ``target`` (a new folder)."""
        self.read().withColumn("bucket", self._bucket()).write.partitionBy("bucket").parquet(target)
        return CurrentTable(self.spark, target, self.key, self.order, self.buckets)


def current_exams(rows: DataFrame) -> DataFrame:
    """One current row per exam, all columns as stored."""
    require_columns(rows, exam_columns())
    return latest_versions(rows.select(*exam_columns()))
