"""Quality rules with a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed byte n-grams are counted: one over trusted
documents, one over the whole raw corpus.  A document stays when the ratio of
their likelihoods, per n-gram, reaches a fixed threshold.  Simple rules on
word counts and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from vitalspark.llm.texts import ASCII_SPACE, map_texts
from vitalspark.llm.words import run_numbers, word_numbers
from vitalspark.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# Byte n-grams fall into this many buckets; a table of them has a fixed size.
NGRAM = 3
BUCKETS = 1 << 16
# Counts of this many buckets travel together.
BLOCK = 1 << 12
# Texts whose n-grams are counted together.
COUNT_TEXTS = 200
# Documents below this mean log-likelihood ratio are dropped.
THRESHOLD = -0.5


def buckets_of(text: str) -> np.ndarray:
    """The bucket of each byte n-gram of a whole text."""
    data = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
    count = max(0, len(data) - NGRAM + 1)
    value = np.zeros(count, dtype=np.uint32)
    for i in range(NGRAM):
        value = value * np.uint32(0x01000193) + data[i:i + count]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(16)


def add_counts(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts that all tasks sent for a block of buckets."""
    total = np.zeros(BLOCK, dtype=np.int64)
    for batch in batches:
        for counts in batch.column("counts").to_pylist():
            total += np.frombuffer(counts, dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()])], names=["block", "counts"])


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts of all rows.

    Every task sends one row per block of buckets, and the driver gets BUCKETS
    sums, however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for at in range(0, len(texts), COUNT_TEXTS):
                grams = np.concatenate([buckets_of(text or "") for text in texts[at:at + COUNT_TEXTS]])
                total += np.bincount(grams, minlength=BUCKETS)
        if total.any():
            blocks = [block.tobytes() for block in total.reshape(-1, BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks))), pa.array(blocks)], names=["block", "counts"])

    schema = "block long, counts binary"
    sums = np.zeros((BUCKETS // BLOCK, BLOCK))
    for row in docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add_counts, schema).collect():
        sums[row["block"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return sums.ravel()


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, log of its probability among trusted over that among raw
    n-grams, each smoothed by one count per bucket."""
    return np.log((trusted + 1) / (trusted.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def measure(text: str | None, numbers: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in
    repeated windows of a whole text; ``numbers`` stand for its words."""
    if not text:
        return 0, 0, 0, 0, 0
    lines: set[str] = set()
    n_dup_lines = 0
    for line in text.split("\n"):
        if line in lines:
            n_dup_lines += 1
        elif line.strip(ASCII_SPACE):
            lines.add(line)
    n_repeated = 0
    runs = run_numbers(numbers, WINDOW)
    order = np.sort(runs)
    again = order[1:][order[1:] == order[:-1]]
    if len(again):
        starts = np.flatnonzero(np.isin(runs, again))
        edges = np.zeros(len(numbers) + 1, dtype=np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        n_repeated = int((np.cumsum(edges) > 0).sum())
    return (len(numbers), len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)),
            n_dup_lines, n_repeated)


def judge_quality(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row per document: its measures, ``base_failed``, the mean ratio
    ``target_ratio`` and ``kept``.

    Null and empty texts have no words and fail.  Texts too short for an
    n-gram have ratio 0.
    """
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(texts: list[str | None]) -> list:
        rows = []
        for text, numbers in zip(texts, word_numbers([(text or "").encode() for text in texts])):
            measures = measure(text, numbers)
            grams = buckets_of(text or "")
            ratio = float(table.value[grams].mean()) if len(grams) else 0.0
            failed = measures[0] < MIN_WORDS or 100 * measures[4] > MAX_REPEATED_PERCENT * measures[0]
            rows.append((*measures, failed, ratio, not failed and ratio >= THRESHOLD))
        return list(zip(*rows)) or [[]] * 8

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return map_texts(docs, judge, [*(StructField(name, LongType()) for name in counts),
                                   StructField("base_failed", BooleanType()),
                                   StructField("target_ratio", DoubleType()), StructField("kept", BooleanType())])


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; all documents labelled
    as good are the trusted ones.

    Labels grow with the documents, so both sides of their join are sorted, at
    every size; the other passes move no text."""
    docs = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    trusted = count_ngrams(docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left_semi"))
    return judge_quality(docs, log_ratios(trusted, count_ngrams(docs)))
