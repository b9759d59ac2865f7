"""The conversations are made up for the tests."""

import hashlib
import random

import pytest

from plantmart.llm import prefix_trie
from plantmart.llm.prefix_trie import TernaryTree, count_openings, medians_first

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def by_hand(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in nodes if q)]
        ends = ",".join(str(c) for c in sorted(members) if conversations[c] == path)
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
                     len(leaves), sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [500_000, 40, 3])
def test_same_as_grouping_every_opening(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(shard_turns)
    turns = [(role, " ".join(["word"] * n)) for role in ("user", "assistant", "") for n in (0, 1, 5)]
    known = {draw.randrange(-50, 20_000): tuple(draw.choices(turns[:draw.choice([2, 9])], k=draw.randrange(6))) for _ in range(80)}
    known |= {20_001: tuple(turns) * 30, 20_002: tuple(turns) * 30 + (turns[0],), 20_003: ()}
    known |= dict.fromkeys(range(30_000, 39_000, 300), known[20_001][:3])
    rows = [(conv, None if i == 0 else i, role or None, text or None, 0) for conv, found in known.items() for i, (role, text) in enumerate(found)]
    draw.shuffle(rows)
    found = count_openings(spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], SCHEMA), spark.createDataFrame([(c,) for c in [*known, None]], "conv_id bigint"))
    assert found.columns == list(COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(known)


def test_repeated_rows_are_repeated_turns_and_empty_tables_have_no_nodes(spark):
    docs = spark.createDataFrame([(1, 1, "user", "a long " * 100_000, 0)] * 2, SCHEMA)
    assert sorted(r.depth for r in count_openings(docs).collect()) == [0, 1, 2]
    assert count_openings(docs.limit(0)).count() == 0


def test_trees_stay_balanced():
    tree = TernaryTree()
    assert sorted(medians_first(1000)) == list(range(1000))
    for i in medians_first(1000):
        assert tree.insert([i, 5], [1, 1])[0] == 0
    heights = [0] * len(tree.key)
    for node in range(len(tree.key) - 1, 0, -1):
        heights[node] = 1 + max(heights[tree.less[node]], heights[tree.more[node]])
    assert heights[tree.child[0]] == 10
