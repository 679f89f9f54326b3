"""Sharding a corpus in a random order: a two-pass external shuffle.

The first pass scatters the rows by a seeded hash into buckets that fit in
memory.  The second shuffles each bucket as a whole (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it.  The buckets in a row are a random order
of the corpus, which is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

SHARDS = 40
SEED = 20
# Bytes of text in a bucket, on average.
BUCKET_BYTES = 8 << 20
# What a row weighs beside its text.
ROW_BYTES = 16


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Write ``doc_id`` and ``text`` of every row under ``path``, one folder per
    ``shard``, and return the stored table with each row's ``slot``.

    Row counts of shards differ by one at most; slots count from 0 without
    gaps.  Null texts stay null.  A row's bucket follows from its id and text,
    so a task that runs again meets the same rows; rows equal in both share a
    bucket and keep slots of their own.  No rows give an empty table.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + ROW_BYTES
    n_rows, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = n_bytes // BUCKET_BYTES + 1
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(buckets)))
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    ahead = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, a few bytes each.
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    in_buckets = scattered.repartition(buckets, "bucket").groupBy("bucket").agg(
        F.shuffle(F.sort_array(F.collect_list(F.struct("doc_id", "text"))), seed).alias("rows"))
    placed = in_buckets.join(F.broadcast(offsets), "bucket").select(
        "ahead", F.posexplode("rows").alias("at", "row")).select("row.*", (F.col("ahead") + F.col("at")).alias("place"))
    cut = placed.withColumn("shard", F.expr(f"cast(place * {shards} div {max(1, n_rows)} as int)"))
    cut.select("doc_id", "text", "shard", F.expr(f"place - (shard * {n_rows}L + {shards - 1}) div {shards}").alias("slot")
               ).write.partitionBy("shard").parquet(path)
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard all documents and return the place, size and checksum of each
    stored row."""
    stored = write_shards(read_table(spark, folder, "documents"), new_work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return stored.select("doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
