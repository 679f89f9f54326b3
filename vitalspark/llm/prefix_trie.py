"""The trie of conversation prefixes: what a prefix cache would share and save.

Each distinct sequence of first turns is a node, known by a chained digest.
Sums over subtrees come from shards of whole paths.  A shard enumerates its
distinct prefixes, gives them slots by a minimal perfect hash, scatters its
weights into flat arrays and adds them up through the parents' slots, deepest
first.  Weights are laid out so that each counts in one conversation only; the
shards' sums then add up to those of the whole trie, whatever the shards are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import new_work_dir

ROOT = bytes(16)
NO_NODE = b"\xff" * 16
NOTHING = hashlib.sha256().hexdigest()
# Rows whose prefixes a shard holds at once.
SHARD_ROWS = 1 << 18
# Children of one node are spread over this many join keys.
SPREAD = 64
ODD = np.uint64(0x9E3779B97F4A7C15)


def hash_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, a ``digest`` of role and text, and the ``chars`` of
    the text.  Null roles and texts are empty.  Other columns are not read."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    return turns.select("conv_id", "turn", digest.alias("digest"), F.char_length(text).cast("long").alias("chars"))


class SlotTable:
    """A minimal perfect hash of distinct 16-byte keys, with the keys stored by
    slot, so that a key outside the table is told apart.

    Keys alone in their cell of a level get the next slots; the others go on
    to another level with another hash.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.keys = np.empty_like(keys)
        left, taken = keys, 0
        while len(left):
            cells = self.cells(left, len(self.levels), 2 * len(left))
            single = np.bincount(cells, minlength=2 * len(left)) == 1
            self.levels.append(np.where(single, taken + np.cumsum(single) - 1, -1))
            alone = single[cells]
            self.keys[self.levels[-1][cells[alone]]] = left[alone]
            taken += np.count_nonzero(alone)
            left = left[~alone]

    @staticmethod
    def cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ keys[:, 1] * (ODD + np.uint64(2 * level))) * ODD
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        slots = np.full(len(keys), -1)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = table[self.cells(keys[open_], level, len(table))]
        known = slots >= 0
        known[known] = (self.keys[slots[known]] == keys[known]).all(axis=1)
        return np.where(known, slots, -1)


def keys_of(digests: list[bytes]) -> np.ndarray:
    """16-byte values as pairs of numbers."""
    return np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``nodes`` and the sums of ``weights`` (a column each) over their
    subtrees.  Parents outside ``nodes`` get nothing."""
    _, first = np.unique(nodes.view([("a", "u8"), ("b", "u8")]).ravel(), return_index=True)
    table = SlotTable(nodes[first])
    slots = table.find(nodes)
    sums = np.zeros((len(first), weights.shape[1]), dtype=np.int64)
    np.add.at(sums, slots, weights)
    parent, depth = np.empty(len(first), dtype=np.int64), np.empty(len(first), dtype=np.int64)
    parent[slots[first]], depth[slots[first]] = table.find(parents[first]), depths[first]
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inside = level[parent[level] >= 0]
        np.add.at(sums, parent[inside], sums[inside])
    return table.keys, sums


def paths(turns: DataFrame) -> DataFrame:
    """A row for each conversation and depth from 0: its ``node`` there, the
    ``parent``, the last turn's ``chars``, and whether it ``ends`` there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "depth", "node", "parent", "chars", "ends"]
        last = None  # the latest row, kept back until it is known whether its conversation goes on
        for batch in batches:
            rows = []
            for conv_id, digest, chars in zip(*(column.to_pylist() for column in batch.columns)):
                if last is None or last[0] != conv_id:
                    if last is not None:
                        rows.append((*last, True))
                    last = (conv_id, 0, ROOT, None, 0)
                if digest is not None:
                    rows.append((*last, False))
                    node = hashlib.blake2b(last[2] + digest, digest_size=16).digest()
                    last = (conv_id, last[1] + 1, node, last[2], chars)
            yield batch_of(rows, names)
        if last is not None:
            yield batch_of([(*last, True)], names)

    def batch_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)

    ordered = turns.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "digest")
    return ordered.select("conv_id", "digest", "chars").mapInArrow(
        run, "conv_id long, depth long, node binary, parent binary, chars long, ends boolean")


def shard_sums(weighted: DataFrame, shard_rows: int) -> DataFrame:
    """Sums of ``leaf`` and ``saved`` over the subtree of each ``node``.

    A shard holds whole paths, deepest nodes first.  A path of more than
    ``shard_rows`` nodes gets shards of its own, and what its deeper nodes weigh
    is carried to the next one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried_by, carry = None, np.zeros(2, dtype=np.int64)

        def shard(rows: pa.Table) -> pa.RecordBatch:
            nonlocal carried_by, carry
            conversations = rows["conv_id"].to_numpy()
            weights = np.stack([rows["leaf"].to_numpy(), rows["saved"].to_numpy()], axis=1)
            if carried_by == conversations[0]:
                weights[0] += carry
            carried_by = conversations[0] if conversations[0] == conversations[-1] else None
            carry = weights.sum(axis=0)
            parents = [parent or NO_NODE for parent in rows["parent"].to_pylist()]
            nodes, sums = subtree_sums(keys_of(rows["node"].to_pylist()), keys_of(parents), rows["depth"].to_numpy(), weights)
            data = nodes.tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([data[i:i + 16] for i in range(0, len(data), 16)], pa.binary()),
                 pa.array(sums[:, 0]), pa.array(sums[:, 1])], names=["node", "leaf", "saved"])

        held, size = [], 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += batch.num_rows
            while size >= shard_rows:
                rows = pa.concat_tables(held)
                conversations = rows["conv_id"].to_numpy()
                whole = int(np.searchsorted(conversations, conversations[-1])) or size
                yield shard(rows.slice(0, whole))
                held, size = [rows.slice(whole)], size - whole
        if size:
            yield shard(pa.concat_tables(held))

    ordered = weighted.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    partial = ordered.mapInArrow(run, "node binary, leaf long, saved long")
    return partial.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def end_digests(path_rows: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end, the SHA-256 of their ids in
    ascending order, joined by commas.  The ids are hashed as they pass by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    state.update(b",%d" % conv_id)
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256(b"%d" % conv_id)
            yield batch_of(done)
        if node is not None:
            yield batch_of([(node, state.hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                          names=["node", "ends_sha256"])

    ends = path_rows.where("ends").select("node", "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The nodes of the trie of conversations, given as by ``hash_turns``.

    Turns are ordered by ``turn``, null first, and among equals by digest.  A
    row with a null ``digest`` only says that its conversation exists, perhaps
    without turns.  Rows without ``conv_id`` belong to no conversation and are
    left out; without any conversation there is no node, not even the root.

    Per node: ``conv_id``, the smallest conversation that starts with it;
    ``depth``; ``parent_conv_id``, the parent's ``conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves``, the childless nodes of its subtree;
    ``saved_tokens``, which sums over the subtree the length of a node's last
    text times its conversations but one; and ``ends_sha256``, a digest of the
    conversations that end there.
    """
    spark, work = turns.sparkSession, new_work_dir(turns.sparkSession, "prefix_trie")
    paths(turns).write.parquet(f"{work}/paths")
    steps = spark.read.parquet(f"{work}/paths")
    steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                              F.count("*").alias("n_convs")).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    # A node belongs to its smallest conversation, which then owns the rest of
    # its path too.  A node's text is saved once by each other conversation.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"))
    weighted = steps.join(owned, "conv_id", "left").select(
        "conv_id", "depth", "node", "parent", F.lit(0).cast("long").alias("leaf"),
        F.expr("if(depth >= owned_from, 0L, chars)").alias("saved"))
    # The last node of a path that its conversation owns has no children there;
    # a longer conversation with a larger id can still go on from it.
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    leaves = counted.where("n_children = 0").select("conv_id", "depth", F.lit(1).cast("long").alias("childless"))
    weighted = weighted.join(leaves, ["conv_id", "depth"], "left").withColumn("leaf", F.coalesce("childless", "leaf")).drop("childless")

    # Many nodes can share a parent: first one row for each part of its children.
    part = F.pmod(F.xxhash64("node"), F.lit(SPREAD))
    spread = counted.withColumn("part", part)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = spread.select("parent", "part").distinct().join(above, "parent")
    return (spread.join(above, ["parent", "part"], "left").join(shard_sums(weighted, shard_rows), "node")
            .join(end_digests(steps), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
