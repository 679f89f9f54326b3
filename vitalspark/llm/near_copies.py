"""Near-duplicate groups: an exact Jaccard join of word shingles.

A document's set holds the hashes of its runs of five words.  The shingles have
one global order, the rarest first.  Two sets with a similarity of 75 percent
share one of the first quarter of their shingles, and several of the first
third, so only documents that meet there often enough can be linked.  Those
that meet under one hub document form a block, and the blocks are joined with
prefix trees.  Nothing is sampled or capped: every
pair over the threshold is in some block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.components import connected_components
from vitalspark.llm.prefix_tree import PrefixTree
from vitalspark.llm.words import run_numbers, word_numbers
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
# A set shows one shingle in so many beyond the first quarter, and similar sets
# share at least as many of those that they show.
EXTRA_SHARE = 12

# The frequency of a shingle is that of its cell in a table of fixed size.
CELLS = 1 << 22
CELL_MASK = np.uint64(CELLS - 1)
CELL_BLOCKS = 32
# Shingles that are counted together, and those that meet in one task, on average.
COUNT_AT_ONCE = 1 << 20
MEETING_SHINGLES = 2 << 20
# Size of the table that marks the documents whose sets are compared.
MARKS = 1 << 24
# Larger blocks are joined in parts of so many documents or shingles.
PART_SETS = 256
PART_SHINGLES = 1 << 18


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted numbers of each whole text's distinct shingles; a text of
    fewer words has one, a text without words none."""
    for numbers in word_numbers([(text or "").encode().lower() for text in texts]):
        runs = np.sort(run_numbers(numbers, min(SHINGLE_WORDS, len(numbers)))) if len(numbers) else numbers
        yield runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs


def set_id(found: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def to_bytes(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each shingle's number, which tell shingles apart
    and keep their order."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def from_bytes(content: bytes) -> np.ndarray:
    wide = np.zeros((len(content) // 6, 8), dtype=np.uint8)
    wide[:, 2:] = np.frombuffer(content, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def pack(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.tobytes(), 1)


def unpack(content: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(content), dtype=np.int64)


def count_cells(texts: DataFrame) -> np.ndarray:
    """How many documents' shingles fall into each cell, over all documents."""
    size = CELLS // CELL_BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(CELLS, dtype=np.int64), [], 0
        for batch in batches:
            for found in shingle_sets(batch.column(0).to_pylist()):
                waiting.append(found)
                held += len(found)
                if held > COUNT_AT_ONCE:
                    total += np.bincount((np.concatenate(waiting) & CELL_MASK).astype(np.int64), minlength=CELLS)
                    waiting, held = [], 0
        if held:
            total += np.bincount((np.concatenate(waiting) & CELL_MASK).astype(np.int64), minlength=CELLS)
        if total.any():
            parts = [pack(total[at:at + size]) for at in range(0, CELLS, size)]
            yield pa.RecordBatch.from_arrays([pa.array(range(CELL_BLOCKS)), pa.array(parts, type=pa.binary())],
                                             names=["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"block": table.column("block")[:1],
                         "counts": [pack(sum(map(unpack, table.column("counts").to_pylist())))]})

    summed = texts.mapInArrow(count, "block long, counts binary").groupBy("block").applyInArrow(
        add, "block long, counts binary").collect()
    cells = np.zeros(CELLS, dtype=np.int64)
    for row in summed:
        cells[row["block"] * size:(row["block"] + 1) * size] = unpack(row["counts"])
    return cells


def write_meetings(docs: DataFrame, path: str, cells: Broadcast, tasks: int) -> DataFrame:
    """Store each document's ``n_shingles`` and ``set_id`` (a hash of its set,
    null for an empty one), and for every set the first shingles in the global
    order, dealt to ``task`` by their hash."""
    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            sizes, ids, firsts, owners = [], [], [], []
            for found in shingle_sets(batch.column(1).to_pylist()):
                sizes.append(len(found))
                ids.append(set_id(found))
                if len(found) and ids[-1] not in sent:
                    sent.add(ids[-1])
                    count = len(found) - (PERCENT * len(found) + 99) // 100 + 1 + len(found) // EXTRA_SHARE
                    firsts.append(found[np.lexsort((found, cells.value[(found & CELL_MASK).astype(np.int64)]))[:count]])
                    owners.append(np.full(count, ids[-1]))
            yield as_rows(batch.num_rows, doc_id=batch.column(0), n_shingles=pa.array(sizes, type=pa.int64()),
                          set_id=pa.array(ids, type=pa.int64()))
            if firsts:
                shingle, owner = np.concatenate(firsts), np.concatenate(owners)
                task = ((shingle >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                starts = np.flatnonzero(np.diff(task[order], prepend=-1))
                parts = np.split(order, starts[1:])
                yield as_rows(len(parts), task=pa.array(task[order][starts]),
                              shingles=pa.array([to_bytes(shingle[p]) for p in parts], type=pa.binary()),
                              owners=pa.array([owner[p].tobytes() for p in parts], type=pa.binary()))

    kinds = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "task": pa.int64(),
             "shingles": pa.binary(), "owners": pa.binary()}

    def as_rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(n, kind)) for name, kind in kinds.items()],
                                          names=list(kinds))

    rows = docs.select("doc_id", "text").mapInArrow(
        first_shingles, "doc_id long, n_shingles long, set_id long, task long, shingles binary, owners binary")
    rows.withColumn("meeting", F.col("task").isNotNull()).write.partitionBy("meeting").option(
        "compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(rows.schema.add("meeting", "boolean")).parquet(path)


def find_hubs(table: pa.Table) -> pa.Table:
    """For every shingle that several sets show, its smallest set as ``hub``,
    each of the sets as ``set_id``, and how many shingles ``met`` so."""
    shingle = from_bytes(b"".join(table.column("shingles").to_pylist()))
    owner = np.concatenate([np.frombuffer(x, dtype=np.int64) for x in table.column("owners").to_pylist()])
    order = np.lexsort((owner, shingle))
    shingle, owner = shingle[order], owner[order]
    once = np.append(True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1]))
    shingle, owner = shingle[once], owner[once]
    starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    counts = np.diff(np.append(starts, len(shingle)))
    hub, shared = np.repeat(owner[starts], counts), np.repeat(counts, counts) > 1
    pairs, met = np.unique(np.stack([hub[shared], owner[shared]], axis=1), axis=0, return_counts=True)
    return pa.table({"hub": pairs[:, 0], "set_id": pairs[:, 1], "met": met})


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each part of a block; rows come sorted by part and set."""
    key, ids, sides, sets = None, [], [], []

    def links() -> pa.RecordBatch:
        found = PrefixTree(sets, np.array(sides), PERCENT).join() if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[pair[i]] for pair in found], type=pa.int64())
                                           for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        for *part, side, set_id, content in zip(*(column.to_pylist() for column in batch.columns)):
            if part != key:
                yield links()
                key, ids, sides, sets = part, [], [], []
            elif set_id == ids[-1]:  # the document is stored repeatedly
                continue
            ids.append(set_id)
            sides.append(side)
            sets.append(from_bytes(content))
    yield links()


def mark_of(doc_id: str) -> F.Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def mark_documents(wanted: DataFrame) -> np.ndarray:
    """A table of fixed size that is true at the mark of every wanted document,
    and at few others."""
    mark = mark_of("doc_id") + 1
    rows = wanted.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")).collect()
    marks = np.zeros(MARKS, dtype=bool)
    for row in rows:
        bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
        marks[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
    return marks


def link_sets(docs: DataFrame, rows: DataFrame, tasks: int, folder: str) -> DataFrame:
    """Links ``a``, ``b`` between sets that connect all similar ones."""
    spark = docs.sparkSession
    met = rows.where("meeting").select("task", "shingles", "owners").repartition(tasks, "task").groupBy("task")
    met.applyInArrow(find_hubs, "hub long, set_id long, met long").groupBy("hub", "set_id").agg(
        F.sum("met").alias("met")).write.parquet(f"{folder}/hubs")
    hubs = spark.read.parquet(f"{folder}/hubs")
    # One document stands for all that have the same set.
    sizes = rows.where("not meeting and set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    least = 1 + F.floor(F.ceil(F.col("n_shingles") * PERCENT / 100) / EXTRA_SHARE)
    hubs.groupBy("set_id").agg(F.sum("met").alias("met")).join(sizes, "set_id").where(F.col("met") >= least).select(
        "set_id", "doc_id", "n_shingles").write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    members = hubs.join(wanted, "set_id").select("hub", "set_id", F.xxhash64("doc_id").alias("doc_hash"), "n_shingles")

    marks = spark.sparkContext.broadcast(mark_documents(wanted))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = pa.array(marks.value[batch.column(0).to_numpy() % len(marks.value)])
            found = list(shingle_sets(batch.column(1).filter(marked).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(marked),
                                              pa.array(map(set_id, found), type=pa.int64()),
                                              pa.array(map(to_bytes, found), type=pa.binary())],
                                             names=["doc_hash", "set_id", "content"])

    docs.select(F.xxhash64("doc_id"), "text").mapInArrow(
        sets, "doc_hash long, set_id long, content binary").write.parquet(f"{folder}/sets")
    contents = spark.read.parquet(f"{folder}/sets")
    blocks = members.groupBy("hub").agg(F.count("*").alias("n"), F.greatest(
        F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).alias("parts")).where("n > 1")
    side = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = members.join(blocks, "hub").select("hub", "set_id", "doc_hash", side.alias("side"), others.alias("other"))
    part = dealt.select("hub", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                        "side", "set_id", "doc_hash")
    # Other documents that are marked by chance can have the same set, so the
    # one that stands for it must match too.
    return (part.join(contents, ["set_id", "doc_hash"]).select("hub", "low", "high", "side", "set_id", "content")
            .repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high", "set_id")
            .mapInArrow(join_blocks, "a long, b long"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to.

    A-Z count as lower case.  Null texts and texts without words have no
    shingles and stand alone; equal sets are linked.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near_copies")
    cells = count_cells(docs.select("text"))
    tasks = int(max(12, cells.sum() // 4 // MEETING_SHINGLES))
    rows = write_meetings(docs, f"{folder}/rows", spark.sparkContext.broadcast(cells), tasks)
    roots = connected_components(link_sets(docs.select("doc_id", "text"), rows, tasks, folder))
    documents = rows.where("not meeting").select("doc_id", "n_shingles", "set_id")
    firsts = documents.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first", F.coalesce("root", "set_id").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(least, "root").select("set_id", "component_id")
    return documents.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return find_near_copies(read_table(spark, folder, "documents"))
