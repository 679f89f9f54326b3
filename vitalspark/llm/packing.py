"""Packing documents into training sequences: concatenate and cut.

All documents form one stream of token ids, which is cut every SEQUENCE_TOKENS
ids.  The first pass encodes the texts and totals the ids of each partition;
prefix sums over these totals give every document its place in the stream, and
the second pass cuts it where a window ends.  Only the last window needs
padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from vitalspark.llm.vocabularies import read_vocabulary, vocabulary_path
from vitalspark.llm.word_pieces import word_pieces
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = np.array([1], dtype="<u4").tobytes()
# Documents that are encoded before their ids are handed on.
WRITE_DOCUMENTS = 1000


def encode_partitions(docs: DataFrame, path: str, vocabulary: str) -> DataFrame:
    """Write ``doc_id`` and ``ids`` of every row with its ``part`` (the
    partition that held it) and ``before`` (the ids ahead of it in there)."""
    spark = docs.sparkSession
    definition = read_vocabulary(spark, vocabulary)
    source = docs.select("doc_id", "text")
    schema = StructType([StructField("part", LongType()), source.schema["doc_id"], StructField("before", LongType()),
                         StructField("ids", BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, WRITE_DOCUMENTS):
                batch = whole.slice(at, WRITE_DOCUMENTS)
                ids = [found + END_ID for found in word_pieces(definition.value).encode(batch.column(1).to_pylist())]
                ends = before + np.cumsum([len(i) // 4 for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part)), batch.column(0),
                     pa.array(np.concatenate([[before], ends[:-1]]).astype(np.int64)), pa.array(ids, type=pa.binary())],
                    names=schema.names)
                before = int(ends[-1])

    source.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def pack_documents(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``continues`` (the document goes on in the next
    sequence) and the piece's ``ids`` as 32-bit little-endian integers.

    Null and empty texts consist of the end id alone.  Rows with equal ids are
    packed separately.  No rows give no sequences.
    """
    encoded = encode_partitions(docs, new_work_dir(docs.sparkSession, "packing"), vocabulary)
    count = F.octet_length("ids").cast("long") / 4
    totals = encoded.groupBy("part").agg(F.sum(count.cast("long")).alias("n"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per input partition, a few bytes each.
    offsets = totals.select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    placed = encoded.join(F.broadcast(offsets), "part").select(
        "doc_id", "ids", count.cast("long").alias("doc_tokens"), (F.col("ahead") + F.col("before")).alias("place"))
    window = F.lit(sequence_tokens).cast("long")
    first, last = F.expr(f"place div {sequence_tokens}"), F.expr(f"(place + doc_tokens - 1) div {sequence_tokens}")
    pieces = placed.select("*", F.explode(F.sequence(first, last)).alias("sequence_id"))
    begin = F.greatest("place", F.col("sequence_id") * window)
    end = F.least(F.col("place") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * window)
    start, length = begin - F.col("place"), end - begin
    return pieces.select(
        "doc_id", start.alias("start"), length.alias("length"), "doc_tokens", "sequence_id",
        (begin - F.col("sequence_id") * window).alias("offset"),
        (end < F.col("place") + F.col("doc_tokens")).alias("continues"),
        F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents with the checksums of their ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "continues")
