"""Token ids in seekable zstandard files.

A file holds one independent zstandard frame per document, then two skippable
frames: the documents' ids and the seek table, which gives each frame's sizes
and checksum.  A reader finds the seek table at the end of the file and
decompresses only the documents that it wants; plain zstandard tools read the
ids of all documents in a row.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.llm.vocabularies import read_vocabulary, vocabulary_path
from vitalspark.llm.word_pieces import word_pieces
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

# Public constants of the seekable zstandard format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

LEVEL = 3
END_ID = 1
# Documents and ids that a reader hands on together.
READ_DOCUMENTS = 500


def numbers(values: Iterable[int], kind: str = "<u4") -> bytes:
    return np.array(list(values), dtype=kind).tobytes()


END = numbers([END_ID])


class TokenFileWriter:
    """Writes documents one by one; memory holds only the tables at the end."""

    def __init__(self, sink) -> None:
        self.sink = sink
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        self.doc_ids: list[int | None] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.sink.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append((len(frame), len(ids), zlib.crc32(ids)))

    def close(self) -> None:
        known = numbers((d is not None for d in self.doc_ids), "u1")
        keys = known + numbers((d or 0 for d in self.doc_ids), "<i8")
        self.sink.write(numbers([SKIPPABLE_MAGIC, len(keys)]) + keys)
        table = np.array(self.entries, dtype="<u4").tobytes()
        footer = numbers([len(self.entries)]) + bytes([HAS_CHECKSUMS]) + numbers([SEEK_TABLE_MAGIC])
        self.sink.write(numbers([SKIPPABLE_MAGIC, len(table) + len(footer)]) + table + footer)


def read_token_file(source, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Documents of a file as (doc_id, ids before it in the file, its ids).

    With ``wanted``, only the frames of these documents are read.  A damaged
    frame or a file without a seek table raises ValueError.
    """
    size = source.size()
    source.seek(size - 9)
    footer = source.read(9)
    if int.from_bytes(footer[5:], "little") != SEEK_TABLE_MAGIC:
        raise ValueError("the file has no seek table at its end")
    count = int.from_bytes(footer[:4], "little")
    table_at = size - 9 - 12 * count
    source.seek(table_at - 8 - 9 * count)
    tail = source.read(9 * count)
    known, doc_ids = np.frombuffer(tail[:count], dtype="u1"), np.frombuffer(tail[count:], dtype="<i8").tolist()
    source.seek(table_at)
    entries = np.frombuffer(source.read(12 * count), dtype="<u4").reshape(-1, 3).astype(np.int64)
    frames_at = np.concatenate([[0], np.cumsum(entries[:, 0])]).tolist()
    starts = np.concatenate([[0], np.cumsum(entries[:, 1] // 4)]).tolist()
    decompressor = zstandard.ZstdDecompressor()
    for i, (length, raw_length, checksum) in enumerate(entries.tolist()):
        doc_id = doc_ids[i] if known[i] else None
        if wanted is None or doc_id in wanted:
            source.seek(frames_at[i])
            ids = decompressor.decompress(source.read(length), max_output_size=raw_length) if raw_length else b""
            if zlib.crc32(ids) != checksum:
                raise ValueError(f"the ids of document {doc_id} are damaged")
            yield doc_id, starts[i], ids


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Encode every whole text of ``docs``, end it with END_ID and write all in
    ascending ``doc_id`` order; return the table of files.

    Null and empty texts have only the end id; null ids come first.  The
    returned table has ``file``, its place ``part``, ``n_documents``,
    ``n_tokens`` and ``start``, the number of ids in all files before it.
    Each attempt at a task writes a file of its own, and the table names only
    those of attempts that counted, so lost executors leave it right.
    """
    spark = docs.sparkSession
    definition = read_vocabulary(spark, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, writer, tokens = None, None, 0
        for batch in batches:
            encoded = word_pieces(definition.value).encode(batch.column(1).to_pylist())
            for doc_id, found in zip(batch.column(0).to_pylist(), encoded):
                if writer is None:
                    system, base = fs.FileSystem.from_uri(folder)
                    system.create_dir(base, recursive=True)
                    name = f"tokens-{uuid.uuid4().hex}.zst"
                    target = system.open_output_stream(f"{base}/{name}", compression=None)
                    writer = TokenFileWriter(target)
                ids = found + END
                tokens += len(ids) // 4
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            target.close()
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "file": f"{folder}/{name}",
                "n_documents": len(writer.entries), "n_tokens": tokens}])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part long, file string, n_documents long, n_tokens long").write.parquet(
        f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the given files: ``doc_id``, ``start`` (the number of
    ids in all documents before it) and ``ids`` (32-bit little-endian)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids"]
        for batch in batches:
            for path, first in zip(*(column.to_pylist() for column in batch.columns)):
                system, name = fs.FileSystem.from_uri(path)
                rows = []
                with system.open_input_file(name) as source:
                    for doc_id, start, ids in read_token_file(source):
                        rows.append((doc_id, first + start, ids))
                        if len(rows) == READ_DOCUMENTS:
                            yield batch_of(rows, names)
                            rows = []
                yield batch_of(rows, names)

    def batch_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return each
    document's place, length and checksum."""
    files = write_token_files(read_table(spark, folder, "documents"), new_work_dir(spark, "token_files"),
                              vocabulary_path("word_bpe_49k.json"))
    return read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))
