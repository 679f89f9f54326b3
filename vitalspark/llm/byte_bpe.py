"""Byte-level byte-pair encoding and decoding with a queue of merge ranks.

The bytes of all new pre-tokens form a linked list of parts.  Every pair of parts
that can merge waits in the bucket of its merge rank.  A two-level bitmap of the
filled buckets gives the lowest rank by find-first-set, and its pairs merge from
the left until one of them makes a pair of a lower rank; entries that an earlier
merge made stale are skipped.  Each merge queues two new pairs at most, so the
work hardly grows faster than the text, however long a pre-token is.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from vitalspark.llm.texts import map_texts
from vitalspark.llm.vocabularies import read_vocabulary, vocabulary_path
from vitalspark.llm.words import WordMemory
from vitalspark.sources.tables import read_table

# The split pattern that belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WIDE_SPACE = re.compile(r"[^\S \t\n\x0b\x0c\r\x1c-\x1f]")


# Bytes of text that are encoded before their ids are handed on.
SLICE_BYTES = 4 << 20
# Bytes of pre-tokens that are merged together.
MERGE_BYTES = 1 << 17
# Stands between pre-tokens; UTF-8 never holds this byte.
BORDER = b"\xff"


class RankQueue:
    """Places waiting by merge rank, in a heap for each rank."""

    def __init__(self, ranks: np.ndarray) -> None:
        """Every place whose rank is not negative waits at first."""
        places = np.flatnonzero(ranks >= 0)
        places = places[np.argsort(ranks[places], kind="stable")]
        found, starts = np.unique(ranks[places], return_index=True)
        self.buckets = dict(zip(found.tolist(), (part.tolist() for part in np.split(places, starts[1:]))))
        self.groups = 0  # bit g: some bucket of ranks 256 g to 256 g + 255 is filled
        self.filled: dict[int, int] = {}  # group to a bitmap of its buckets
        for rank in self.buckets:
            self.mark(rank)

    def mark(self, rank: int) -> None:
        self.filled[rank >> 8] = self.filled.get(rank >> 8, 0) | 1 << (rank & 255)
        self.groups |= 1 << (rank >> 8)

    def push(self, rank: int, place: int) -> None:
        if bucket := self.buckets.get(rank):
            heappush(bucket, place)
        else:
            self.buckets[rank] = [place]
            self.mark(rank)

    def lowest(self) -> int:
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.filled[group]
        return group << 8 | (bits & -bits).bit_length() - 1

    def drop(self, rank: int) -> None:
        """Forget the bucket of a rank, which is empty."""
        del self.buckets[rank]
        self.filled[rank >> 8] ^= 1 << (rank & 255)
        if not self.filled[rank >> 8]:
            self.groups ^= 1 << (rank >> 8)

    def __bool__(self) -> bool:
        return self.groups != 0


class ByteBpe:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: str) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.merged = {token: rank for token, rank in self.ids.items() if len(token) > 1 and BORDER not in token}
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.of_two = np.full(1 << 16, -1, dtype=np.int64)
        for token, rank in self.merged.items():
            if len(token) == 2:
                self.of_two[int.from_bytes(token)] = rank
        self.pattern = regex.compile(SPLIT)
        self.memory = WordMemory(self.encode_words, with_space=True)

    def merge(self, pretokens: list[bytes]) -> list[bytes]:
        """The ids of each pre-token as little-endian unsigned 32-bit integers."""
        data = BORDER + BORDER.join(pretokens) + BORDER
        codes = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
        first = np.append(self.of_two[codes[:-1] << 8 | codes[1:]], -1)
        queue = RankQueue(first)
        waiting = first.tolist()  # rank of the pair that begins at a place
        ids = self.of_byte[codes].tolist()  # of the part that begins at a place, -1 inside of parts
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        rank_of, push = self.merged.get, queue.push
        while queue:
            rank = queue.lowest()
            bucket = queue.buckets[rank]
            while bucket:
                place = heappop(bucket)
                if waiting[place] != rank:
                    continue
                gone, left = after[place], before[place]
                end = after[place] = after[gone]
                before[end] = place
                ids[place], ids[gone], waiting[gone] = rank, -1, -1
                waiting[place] = right_rank = rank_of(data[place:after[end]], -1)
                waiting[left] = left_rank = rank_of(data[left:end], -1)
                if right_rank >= 0:
                    push(right_rank, place)
                if left_rank >= 0:
                    push(left_rank, left)
                if 0 <= right_rank < rank or 0 <= left_rank < rank:
                    break
            if not bucket:
                queue.drop(rank)
        found = np.array(ids)
        border = codes == BORDER[0]
        kept = (found >= 0) & ~border
        cuts = (4 * np.cumsum(kept)[border]).tolist()
        joined = found[kept].astype("<u4").tobytes()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]

    def merge_group(self, group: list[tuple[str, bytes]]) -> Iterator[tuple[str, bytes]]:
        return zip([p for p, _ in group], self.merge([data for _, data in group]) if group else [])

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words that come with the white space before them."""
        split = [[word] if word[:1] == " " and word[1:].isalpha() else self.pattern.findall(word)
                 for word in map(bytes.decode, words)]
        ids, group, size = {}, [], 0
        for pretoken in set().union(*split):
            data = pretoken.encode()
            if (known := self.ids.get(data)) is not None:
                ids[pretoken] = known.to_bytes(4, "little")
                continue
            group.append((pretoken, data))
            size += len(data)
            if size >= MERGE_BYTES:
                ids.update(self.merge_group(group))
                group, size = [], 0
        ids.update(self.merge_group(group))
        return [ids[parts[0]] if len(parts) == 1 else b"".join([ids[p] for p in parts]) for parts in split]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text.

        White space after another character always begins a new pre-token, so a
        text is encoded word by word, each with the white space before it.
        Texts with white space beyond ASCII are encoded as one word.
        """
        whole = [i for i, text in enumerate(texts) if text and not text.isascii() and WIDE_SPACE.search(text)]
        apart = set(whole)
        ids = self.memory.encode([b"" if not text or i in apart else text.encode() for i, text in enumerate(texts)])
        for i, found in zip(whole, self.encode_words([texts[i].encode() for i in whole])):
            ids[i] = found
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def coder(ranks: str) -> ByteBpe:
    return ByteBpe(ranks)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about SLICE_BYTES of a text column, a row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def encode_documents(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of every whole text, as
    little-endian unsigned 32-bit integers; with ``decode`` also ``bytes``, what
    the ids decode to.  Null and empty texts give no ids, and repeated rows equal
    results.  Other columns are not read.

    ``vocabulary`` is the path of a ``.tiktoken`` file that the driver can read.
    """
    ranks = read_vocabulary(docs.sparkSession, vocabulary)
    source = docs.select("doc_id", "text")
    made = ["ids", "bytes"] if decode else ["ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(ranks.value)
        for whole in batches:
            for batch in slices(whole, 1):
                ids = bpe.encode(batch.column(1).to_pylist())
                columns = [ids, map(bpe.decode, ids)][:len(made)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(column, type=pa.binary()) for column in columns)],
                    names=["doc_id", *made])

    return source.mapInArrow(encode, StructType([source.schema["doc_id"], *(StructField(n, BinaryType()) for n in made)]))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` rows with the UTF-8 ``bytes`` that their ids stand for; null
    ids give no bytes."""
    ranks = read_vocabulary(encoded.sparkSession, vocabulary)
    return map_texts(encoded, lambda rows: [[coder(ranks.value).decode(ids or b"") for ids in rows]],
                     [StructField("bytes", BinaryType())], keep=("doc_id", "ids"), text="ids")


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes."""
    coded = encode_documents(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"), decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
