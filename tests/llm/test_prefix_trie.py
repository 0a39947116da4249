"""The tree of shared beginnings against a plain version, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelink.llm import prefix_trie


def plain(conversations):
    """One tuple per node from ``conversations``, a list of (role, text) turns for each id."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, sums = [], {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), *sums[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert df.columns == names
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns: long shared beginnings, equal conversations, one long one and some without turns."""
    rng = random.Random(7)
    system, other = ("system", "You are a helpful desk."), ("system", "")
    talk = {i: [rng.choice([system, system, other])] * rng.randint(0, 1) + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é😀", "why"]))
                                                                           for _ in range(rng.randint(0, 5))] for i in range(300)}
    talk.update({i: [system, ("user", "Hello"), ("assistant", "Hi")] for i in range(1000, 5000, 13)})
    return talk | {-5: [("user", f"turn {i}") for i in range(400)], 9999: [("user", f"turn {i}") for i in range(399)], 77777: []}


@pytest.mark.parametrize("passed, most", [(256, 100_000), (3, 100_000), (10**9, 100_000), (0, 20)])
def test_nodes_match_a_plain_tree(spark, conversations, passed, most, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MOST_FREQUENT", most)
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 500)
    rows = [(c, None if not k else 10 * k, role or None, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "of nobody")], "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("node", F.lit("x")).withColumn("depth", F.lit(None).cast("int")).repartition(6)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(0,), (None,)], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns, ids, passed)) == plain(conversations)


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a"), (2, None, "user", "a"), (2, 3, "user", "a")],
                                  "conv_id long, turn long, role string, text string")
    assert found(prefix_trie.prefix_trie(turns)) == plain({1: [("user", "a")] * 2, 2: [("user", "a")] * 2})
    assert found(prefix_trie.prefix_trie(turns.limit(0))) == []
    assert found(prefix_trie.prefix_trie(turns.limit(0), turns.select("conv_id"))) == plain({1: [], 2: []})


def test_every_digest_has_its_own_slot():
    rng = np.random.default_rng(3)
    digests = rng.integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    digests[:50, 0] = 7
    slots = prefix_trie.Slots(digests[:4000])
    assert sorted(slots.of(digests[:4000])) == list(range(4000)) and (slots.of(digests[4000:]) == -1).all()
    assert len(prefix_trie.Slots(digests[:0]).of(digests[:0])) == 0
