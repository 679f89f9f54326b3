"""Phrases whose words stay together: collocations mined with a sample first.

After Toivonen (1996), a sample of the documents proposes the phrases that may
be frequent.  One pass over all documents then counts exactly the proposed
phrases and their negative border, which are the phrases whose two longest
parts are proposed while they themselves are not.  Where border phrases turn
out to be frequent, an expansion pass counts them and everything that they
extend to, which leaves no frequent phrase outside.  The sample decides only
how much each pass counts, never the result.

Proposed phrases are held as marks in a table of fixed size, and border phrases
are counted under 64-bit hashes.  Phrases that share a mark or a hash cost some
needless counting and change no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A candidate goes when a longer one holds this share of its occurrences.
CONTAINED_PERCENT = 80
SCORE_SCALE = 2_000_000

SAMPLE_SHARE = 1 / 8
MARK_BITS = 26
# Bytes of text whose words are numbered together.
SLICE_BYTES = 1 << 21
# Each language's candidates are ranked in this many parts first.
RANK_PARTS = 64

UNKNOWN_LANGUAGE = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)

# Upper-case letters become lower-case; what ends a piece of text becomes a full stop.
BREAKS = b".,;:!?\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
PLAIN = bytes.maketrans(CAPITALS + BREAKS, CAPITALS.lower() + b"." * len(BREAKS))


class Slice(NamedTuple):
    """The words of some texts in a row: the number at each place (0 between
    pieces of text), and for each number its word and a hash of it."""
    numbers: np.ndarray
    words: pa.Array
    hashes: np.ndarray


class Found(NamedTuple):
    """Distinct phrases of ``size`` words: a place where each occurs, its count
    and hash; which ones to count by name and which are border."""
    size: int
    places: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    named: np.ndarray
    border: np.ndarray


def cut(texts: list[bytes], seed: int) -> Slice:
    """The words of whole texts, hashed with a seed of their language."""
    data = b"".join([b".", *(part for text in texts for part in (text.translate(PLAIN), b"."))])
    codes = np.frombuffer(data, dtype=np.uint8)
    letter, stop = (codes != 32) & (codes != 9), codes == 46
    opens = letter.copy()
    opens[1:] &= ~letter[:-1] | stop[:-1] | stop[1:]
    begins = np.flatnonzero(opens)
    offsets = np.append(np.cumsum(letter, dtype=np.int32)[begins] - 1, np.count_nonzero(letter)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data.translate(None, b" \t"))])
    numbered = packed.dictionary_encode()
    hashes = [xxhash.xxh3_64_intdigest(word, seed) for word in numbered.dictionary.to_pylist()]
    return Slice(numbered.indices.to_numpy().astype(np.int64), numbered.dictionary, np.array(hashes, dtype=np.uint64))


def slices(batch: pa.RecordBatch) -> Iterator[tuple[str, Slice]]:
    """The whole texts of a batch of ``lang`` and ``text``, by language, in
    slices of about SLICE_BYTES."""
    texts, languages = batch.column("text").cast(pa.binary()), batch.column("lang").dictionary_encode()
    owners = languages.indices.to_numpy()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    for owner, language in enumerate(languages.dictionary.to_pylist()):
        rows = np.flatnonzero(owners == owner)
        parts = np.cumsum(sizes[rows], dtype=np.int64) // SLICE_BYTES
        for part in np.split(rows, np.flatnonzero(np.diff(parts)) + 1):
            yield language, cut(texts.take(pa.array(part)).fill_null(b"").to_pylist(), xxhash.xxh3_64_intdigest(language.encode()))


def has_marks(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are marked in a table of 2 ** n bits."""
    slots = hashes >> np.uint64(64 - (len(marks).bit_length() + 5))
    return (marks[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_phrases(piece: Slice, longest: int, marks: np.ndarray | None, earlier: np.ndarray | None = None) -> Iterator[Found]:
    """Phrases of 1 to ``longest`` words that one pass counts.

    Without ``marks`` that is all of them.  With marks it is the marked ones, by
    name, and their border.  With the marks of an ``earlier`` pass too, it is
    those that this pass marked anew or never reached, all by name.
    """
    numbers = piece.numbers
    counts = np.bincount(numbers, minlength=len(piece.words))
    places = np.zeros(len(counts), dtype=np.int64)
    places[numbers] = np.arange(len(numbers))
    ids, hashes, filled = numbers, piece.hashes, numbers > 0
    real = np.arange(len(counts)) > 0
    reached = real  # what the earlier pass counted, by name or as border
    for size in range(1, longest + 1):
        marked = real if marks is None else real & has_marks(marks, hashes)
        if earlier is None:
            known = np.zeros(len(real), dtype=bool)
            yield Found(size, places, counts, hashes, marked, real & ~marked)
        else:
            marked |= real & ~reached
            known = reached & has_marks(earlier, hashes)
            yield Found(size, places, counts, hashes, marked & ~known, known & False)
        here = filled & marked[ids]
        starts = np.flatnonzero(here[:-1] & here[1:])
        pairs = ids[starts] * len(piece.words) + numbers[starts + size] if size < longest else starts[:0]
        if not len(pairs):
            return
        _, first, inverse, counts = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
        places = starts[first]
        before = hashes[ids[places]]
        reached = known[ids[places]] & known[ids[places + 1]]
        hashes = (before ^ (before >> np.uint64(29))) * MIX + piece.hashes[numbers[places + size]]
        hashes ^= hashes >> np.uint64(32)
        real = np.ones(len(places), dtype=bool)
        filled = np.zeros(len(numbers), dtype=bool)
        filled[starts] = True
        ids = np.zeros(len(numbers), dtype=np.int64)
        ids[starts] = inverse


def languages_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")


def propose(docs: DataFrame, share: float, least: int, longest: int) -> DataFrame:
    """The ``hash`` of every phrase that occurs ``least`` times in a sample of
    the documents, chosen by a hash of their texts and languages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in slices(batch):
                for found in count_phrases(piece, longest, None):
                    yield pa.RecordBatch.from_arrays([pa.array(found.hashes[found.named].view(np.int64)),
                                                      pa.array(found.counts[found.named])], names=["hash", "n"])

    sample = docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = languages_and_texts(sample).mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).select("hash")


def table_of_marks(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit for each value of the first ``bits`` bits of a hash.  The driver
    gets at most 2 ** (bits - 6) rows, however many phrases there are."""
    slots = hashes.select(F.shiftrightunsigned("hash", 64 - bits).alias("slot"))
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("marks")).toArrow()
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    table[cells["cell"].to_numpy()] = cells["marks"].to_numpy()
    return table.view(np.uint64)


def count_pass(docs: DataFrame, marks: np.ndarray, earlier: np.ndarray | None, longest: int) -> DataFrame:
    """Counts ``n`` of what one pass takes: named phrases by ``lang`` and
    ``phrase``, border phrases by ``hash``.  The first pass also gives each
    language's number of words, with neither."""
    tables = docs.sparkSession.sparkContext.broadcast((marks, earlier))

    def batch_of(language: str | None, phrases, hashes, counts) -> pa.RecordBatch:
        languages = pa.repeat(pa.scalar(language, pa.string()), len(counts))
        return pa.RecordBatch.from_arrays([languages, phrases, hashes, pa.array(counts, pa.int64())], names=["lang", "phrase", "hash", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, old = tables.value
        for batch in batches:
            for language, piece in slices(batch):
                if old is None:
                    yield batch_of(language, pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()), [np.count_nonzero(piece.numbers)])
                for found in count_phrases(piece, longest, new, old):
                    places, outside = found.places[found.named], found.hashes[found.border]
                    words = [piece.words.take(pa.array(piece.numbers[places + i])) for i in range(found.size)]
                    phrases = pc.binary_join_element_wise(*words, b" ").cast(pa.string())
                    yield batch_of(language, phrases, pa.nulls(len(places), pa.int64()), found.counts[found.named])
                    yield batch_of(None, pa.nulls(len(outside), pa.string()), pa.array(outside.view(np.int64)), found.counts[found.border])

    partial = languages_and_texts(docs).mapInArrow(run, "lang string, phrase string, hash long, n long")
    return partial.groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS,
                     sample_share: float = SAMPLE_SHARE, bits: int = MARK_BITS) -> DataFrame:
    """Every phrase of at most ``longest`` words that occurs ``min_count`` times
    in its language, as ``lang``, ``phrase`` (words joined by a space) and
    ``n``; a row with a null phrase has the language's number of words.

    Words are what stands between spaces and tabs, with A-Z in lower case, and
    phrases do not cross punctuation or line breaks.  Null texts are empty and a
    null language is ``und``.  Rows that are repeated count each time.
    """
    spark = docs.sparkSession
    docs = docs.select("lang", "text")
    work = new_work_dir(spark, "phrases")
    least = max(1, int(0.6 * sample_share * min_count))
    marks = table_of_marks(propose(docs, sample_share, least, longest), bits)

    def run(name: str, *tables) -> DataFrame:
        counts = count_pass(docs, *tables, longest)
        counts.where((F.col("n") >= min_count) | F.expr("phrase is null and hash is null")).write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    first = run("first", marks, None)
    missing = table_of_marks(first.where("hash is not null").select("hash"), bits)
    found = first.where("hash is null")
    if missing.any():
        found = found.unionByName(run("expansion", marks | missing, marks))
    return found.select("lang", "phrase", "n")


def collocations(frequent: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of two and more words of each language, from the table
    of ``frequent_phrases``.

    A phrase is cut after each of its words but the last; with ``a`` its count
    and ``l`` and ``r`` those of both parts, the score of a cut is
    ``floor(2000000 a / (l + r))``.  The cut with the lowest score counts, the
    first one among equals.  Phrases that lie inside a longer one with at least
    80% of their count are dropped.  Ties in score and count keep the order of
    the phrases' bytes.
    """
    counts = frequent.where("phrase is not null").select(
        "lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), F.col("n").alias("a"))
    candidates = counts.where("size > 1")
    cuts = candidates.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                             "right": F.expr("substring_index(phrase, ' ', k - size)")})
    parts = [counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    cuts = cuts.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"])
    # Decimals, since the products can pass 64 bits.
    score = F.expr(f"({SCORE_SCALE} * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase").agg(F.max("size").alias("size"), F.max("a").alias("a"),
                                                F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The phrases inside a longer one: s words after its first b ones.
    inside = F.expr("""flatten(transform(sequence(2, size - 1), s -> transform(sequence(0, size - s), b ->
        substring_index(substring_index(phrase, ' ', b + s), ' ', -s))))""")
    held = candidates.where("size > 2").select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("within"))
    held = held.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    wide = "cast({} as decimal(20, 0))"
    kept = scored.join(held, ["lang", "phrase"], "left").where(
        f"within is null or 100 * {wide.format('within')} < {CONTAINED_PERCENT} * {wide.format('a')}")
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    leaders = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = frequent.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the stored documents."""
    return collocations(frequent_phrases(read_table(spark, folder, "documents")))
