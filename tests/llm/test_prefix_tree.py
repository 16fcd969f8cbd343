"""The tree of conversation beginnings against a plain count; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from episcope.llm import prefix_tree


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every beginning and what lies below it, one by one."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in convs if len(conversations[c]) == len(node)) for node, convs in members.items()}
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node],
             saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items()}


def made_up(n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(6)
    says = [("user", "hé"), ("assistant", "hé"), ("user", ""), ("", "user"), *(("user", f"reply {i}") for i in range(40))]
    common = [rng.choices(says, k=9) for _ in range(3)]
    return {i: common[rng.randrange(3)][:rng.randrange(10)] + rng.choices(says[:9], k=rng.randrange(4))
            + [(f"u{i}", "own")] * (i % 3) for i in range(n)}


def test_tree_matches_a_plain_count(spark, monkeypatch):
    conversations = made_up(600) | {1000 + i: [("user", "the same")] * 5 for i in range(50)} | {2000: [], 2001: []}
    rows = [(i, k or None, role or None, text or None, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")],
                                  "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    want = brute_force(conversations)
    for size in (prefix_tree.TURNS, 60):  # 60: many small shards, merged in several rounds
        monkeypatch.setattr(prefix_tree, "TURNS", size)
        found = prefix_tree.prefix_report(turns, ids).collect()
        assert len(found) == len(want) and set(map(tuple, found)) == want
    assert prefix_tree.prefix_report(turns.limit(0)).count() == 0


def test_every_node_has_a_cell_of_its_own():
    rng = np.random.default_rng(3)
    trie, nodes = prefix_tree.DoubleArray(), np.zeros(1, np.int64)
    seen = {0}
    for _ in range(6):
        children = [np.sort(rng.choice(3000, rng.choice([1, 1, 2, 30]), replace=False)) for _ in nodes]
        above, codes = np.repeat(nodes, [len(c) for c in children]), np.concatenate(children)
        trie.add(above, codes)
        cells = trie.step(above, codes)
        assert (cells > 0).all() and not seen & set(cells.tolist()) and len(set(cells.tolist())) == len(cells)
        assert (trie.step(above, codes + 5000) == prefix_tree.FREE).all()
        seen |= set(cells.tolist())
        nodes = cells[:300]
