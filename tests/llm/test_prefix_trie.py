import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from martcraft.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_trie(chats):
    """Rows of the trie of {conv_id: [(role, text), ...]} by listing every opening."""
    members = defaultdict(set)
    for conv, steps in chats.items():
        for depth in range(len(steps) + 1):
            members[tuple(steps[:depth])].add(conv)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(conv for conv in own if len(chats[conv]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(len(other) == len(node) + 1 for other in below),
                     sum(not any(o[:-1] == other and o for o in members) for other in below),
                     sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_chats(seed, count):
    """Random turns of a few words, so that openings, whole conversations and turnless ones repeat."""
    draw = random.Random(seed)
    return {conv * 3 + 1: [(draw.choice("ua"), draw.choice(("", "é", "yes", "no no")))
                           for _ in range(draw.choice((0, 1, 2, 3, 3, 6)))] for conv in range(count)}


@pytest.mark.parametrize("shard_turns", [1_000_000, 40, 7])
def test_trie_equals_brute_force(spark, monkeypatch, shard_turns):
    """Small shards let openings, and groups of equal conversations, reach over several of them."""
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    chats = made_up_chats(5, 120)
    rows = [(conv, i, role, text or None) for conv, steps in chats.items() for i, (role, text) in enumerate(steps)]
    ids = spark.createDataFrame([(conv,) for conv in chats] + [(None,)], "conv_id long")
    got = prefix_trie.opening_trie(spark.createDataFrame(rows + [(None, 1, "u", "lost")], SCHEMA), ids)
    assert sorted(map(tuple, got.collect()), key=str) == brute_trie(chats)


def test_long_conversation_and_null_turns(spark):
    chats = {1: [("u", "x")] * 3000, 2: [("u", "x")] * 2999 + [("u", "y")], 3: [("u", "x"), ("u", "x")]}
    rows = [(conv, i if i else None, *step) for conv, steps in chats.items() for i, step in enumerate(steps)]
    got = prefix_trie.opening_trie(spark.createDataFrame(rows, SCHEMA).withColumn("codes", prefix_trie.F.lit(1)))
    found = {(r["conv_id"], r["depth"]): r for r in got.collect()}
    assert len(found) == 3002
    root = found[1, 0]
    assert (root["n_convs"], root["n_children"], root["n_leaves"], root["saved_tokens"]) == (3, 1, 2, 2 + 2999)
    assert found[2, 3000]["parent_conv_id"] == 1 and found[1, 2]["ends_sha256"] == hashlib.sha256(b"3").hexdigest()


def test_no_conversations(spark):
    assert prefix_trie.opening_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_range_minimum_equals_plain_minimum():
    values = np.random.default_rng(1).integers(0, 6, 37)
    table = prefix_trie.RangeMinimum(values)
    first, last = (grid.ravel() for grid in np.triu_indices(37))
    assert (table.between(first, last) == [values[a:b + 1].min() for a, b in zip(first, last)]).all()
    for least in range(7):
        right, left = (table.reach(np.arange(37), np.full(37, least), side) for side in (False, True))
        for i in range(37):
            assert right[i] == next((j - 1 for j in range(i + 1, 37) if values[j] < least), 36)
            assert left[i] == next((j for j in range(i, 0, -1) if values[j] < least), 0)
