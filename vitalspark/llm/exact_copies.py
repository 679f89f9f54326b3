"""Exact deduplication with an extendible-hash index on shared files.

Texts are compared without their ASCII white space.  The leading bits of a
text's hash are its slot in the index's directory, which leads to a bucket.
Doubling the directory splits the buckets that are overfull.  What doubling
cannot split, such as many copies of one text, gets overflow pages, so no task
ever meets all copies of a text.  Owner tasks go through the stored pages in
hash order, chain texts of equal hash and compare their bytes; chains of
different pages are then matched by SHA-256.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.llm.texts import ASCII_SPACE
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

# Texts that a bucket or page holds before it is overfull.
PAGE_ROWS = 10_000
# Doublings of a directory whose slots would hold PAGE_ROWS texts each.
DOUBLINGS = 2


def make_directory(entries: DataFrame, n_rows: int, page_rows: int) -> tuple[int, DataFrame]:
    """The directory's depth and its slots, each with its ``bucket`` and the
    number of ``pages`` there.

    A bucket is shared by neighbouring slots as long as they fit together.  The
    directory has some 2 ** DOUBLINGS slots per PAGE_ROWS texts, a few bytes
    each.
    """
    least = max(1, math.ceil(math.log2(max(2, n_rows / page_rows))))
    depth = least + DOUBLINGS
    slots = entries.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("slot")).agg(F.count("*").alias("n"))
    bucket, pages = F.col("slot"), F.ceil(F.col("n") / page_rows)
    for bits in range(1, DOUBLINGS + 1):  # wider buckets win where they fit
        first = F.shiftleft(F.shiftright("slot", bits), bits)
        together = F.sum("n").over(Window.partitionBy(first))
        bucket = F.when(together <= page_rows, first).otherwise(bucket)
        pages = F.when(together <= page_rows, F.lit(1)).otherwise(pages)
    return depth, slots.select("slot", bucket.alias("bucket"), pages.alias("pages"))


def write_index(docs: DataFrame, path: str, page_rows: int) -> DataFrame:
    """Store every text without white space under its bucket and page, in the
    order of its hash."""
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, ASCII_SPACE, "")
    entries = docs.select("doc_id", F.length(text).alias("n_chars"), bare.alias("bare"), F.xxhash64(bare).alias("key"))
    depth, directory = make_directory(entries, docs.count(), page_rows)
    page = F.pmod(F.xxhash64("doc_id", "n_chars"), F.col("pages"))
    placed = (entries.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(F.broadcast(directory), "slot")
              .select("doc_id", "n_chars", "bare", "key", "bucket", page.alias("page")))
    (placed.repartition("bucket", "page").sortWithinPartitions("bucket", "page", "key")
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def chain_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the chains of equal texts among rows in hash order."""
    made, key_now, chain = TaskContext.get().partitionId() << 40, None, []
    for batch in batches:
        numbers, digests = [], []
        for key, bare in zip(batch.column(2).to_pylist(), batch.column(3)):
            if key != key_now:
                key_now, chain = key, []
            content = bare.as_buffer()
            found = next((link for link in chain if link[0].equals(content)), None)
            if found is None:
                made += 1
                found = (pa.py_buffer(content.to_pybytes()), made, hashlib.sha256(content).hexdigest())
                chain.append(found)
            numbers.append(found[1])
            digests.append(found[2])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(numbers, type=pa.int64()),
                                          pa.array(digests, type=pa.string())],
                                         names=["doc_id", "n_chars", "chain", "text_sha256"])


def find_exact_copies(docs: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Texts that differ in ASCII white space alone are copies; null counts as
    empty.  Of each group the longest original text stays, then the smallest
    id.  Repeated rows of one id count as rows and share their verdict.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact_copies")
    index = write_index(docs, f"{folder}/index", page_rows)
    index.select("doc_id", "n_chars", "key", "bare").mapInArrow(
        chain_copies, "doc_id long, n_chars int, chain long, text_sha256 string").write.parquet(f"{folder}/chains")
    rows = spark.read.parquet(f"{folder}/chains")
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("least"))).alias("best")
    chains = rows.groupBy("chain", "text_sha256").agg(F.count("*").alias("n"), best)
    groups = chains.groupBy("text_sha256").agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
    verdicts = chains.select("chain", "text_sha256").join(groups, "text_sha256").select(
        "chain", "group_size", (-F.col("best.least")).alias("keep_id"))
    return rows.join(verdicts, "chain").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return find_exact_copies(read_table(spark, folder, "documents"))
