"""The trie of conversations against one built in memory.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from starling.llm import prefix_trie
from starling.llm.prefix_trie import SlotTable

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def expected_trie(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others if c is not None})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[said[conv][:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    ends = {n: ",".join(str(c) for c in members[n] if said[c] == n) for n in members}
    return {
        (members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n in members
    }


def made_up_turns(seed):
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "é" * 30, ""]), "x", "y") for c in rng.sample(range(10_000), 150) for t in range(rng.randint(1, 6))]
    copies = [(20_000 + i, t, "user", "the same", None, None) for i in range(80) for t in range(3)]
    odd = [(30_000, None, None, None, None, None), (30_000, 1, None, "x", None, None), (None, 1, "user", "lost", None, None), (-5, 1, "user", "the same", None, None)]
    return rows + copies + odd


@pytest.mark.parametrize("shard_rows", [60, 500_000])
def test_equals_the_trie_in_memory(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(prefix_trie, "_RUN", 2)  # so that conversations are combined from several runs
    rows = made_up_turns(4)
    others = [20_000, 50_000, 50_001, None]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in others], "conv_id long"), shard_rows).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == expected_trie(rows, others)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ids_are_hashed_piece_by_piece(spark):
    rows = [(i % 3, i % 2, i) for i in range(50)]
    found = prefix_trie._listed_hashes(spark.createDataFrame(rows, "a long, b long, conv_id long"), piece=3).collect()
    expected = {(a, b, hashlib.sha256(",".join(str(i) for x, y, i in rows if (x, y) == (a, b)).encode()).hexdigest()) for a, b, _ in rows}
    assert {tuple(r) for r in found} == expected


def test_slots_are_minimal_and_tell_strangers():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-(2**63), 2**63, (2, 5000))
    a[:100] = a[0]  # digests that agree in one half
    with np.errstate(over="ignore"):
        table = SlotTable(a, b)
        assert sorted(table.find(a, b)) == list(range(5000))
        assert (table.find(b, a) == -1).all()
        assert len(SlotTable(a[:0], b[:0]).find(a, b)) == 5000
