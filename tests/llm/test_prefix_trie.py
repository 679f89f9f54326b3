"""The trie of conversation prefixes against a plain one.  All turns are made up."""

import hashlib
import random

import numpy as np
import pytest

from vitalspark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    """Nodes of ``conversations``, a dict of lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, found in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(c for c in found if len(conversations[c]) == len(node))
        rows.add((min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
                  sum(len(other) == len(node) + 1 for other in below),
                  sum(not any(o[:-1] == other for o in members if o) for other in below),
                  sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up_conversations():
    draw = random.Random(3)
    conversations = {i: [(draw.choice(["user", "a"]), draw.choice(["", "é", "hello"])) for _ in range(draw.randrange(6))] for i in range(60)}
    conversations |= {i: [("user", "same")] * 4 for i in range(100, 140)}
    conversations |= {200: [("user", "same")] * 30, 99: [("user", "same")] * 31, 201: [("user", "same")] * 12}
    return conversations


@pytest.mark.parametrize("shard_rows", [1, 7, 50, 1 << 18])
def test_nodes_equal_a_plain_trie(spark, shard_rows):
    conversations = made_up_conversations()
    rows = [(c, turn, role, text, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = prefix_trie.hash_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long").selectExpr(
        "conv_id", "cast(null as long) as turn", "cast(null as binary) as digest", "0L as chars")
    got = [tuple(row) for row in prefix_trie.prefix_trie(turns.union(names), shard_rows).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(conversations)


def test_missing_values_and_no_conversations(spark):
    rows = [(1, 0, None, "b", ""), (1, None, "user", None, ""), (2, 5, "user", "", ""), (None, 1, "user", "lost", "")]
    got = prefix_trie.prefix_trie(prefix_trie.hash_turns(spark.createDataFrame(rows, SCHEMA)))
    assert {tuple(row) for row in got.collect()} == plain_trie({1: [("user", ""), ("", "b")], 2: [("user", "")]})
    assert prefix_trie.prefix_trie(prefix_trie.hash_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_slots_are_perfect_and_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
