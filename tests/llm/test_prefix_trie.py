"""The trie of conversations against counting every prefix by hand."""

from __future__ import annotations

import hashlib
import random

import pytest

from touchline.llm import prefix_trie
from touchline.llm.radix_tree import Node, Run, insert

ROWS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def all_prefixes(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    members, ends = {}, {}
    for conv_id, turns in conversations:
        ends.setdefault(tuple(turns), []).append(conv_id)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)

    def row(prefix: tuple) -> tuple:
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ids = ",".join(map(str, sorted(ends.get(prefix, []))))
        parent = min(members[prefix[:-1]]) if prefix else None
        counts = len(members[prefix]), len(children), len(leaves), saved
        return min(members[prefix]), len(prefix), parent, *counts, hashlib.sha256(ids.encode()).hexdigest()

    return sorted(map(row, members), key=str)


@pytest.mark.parametrize("stretch, piece", [(1, 1), (2, 3), (5, 10_000), (20_000, 10_000)])
def test_counts_equal_all_prefixes(spark, monkeypatch, stretch, piece):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    chance = random.Random(4)
    # made-up turns: few different ones, so that many conversations begin alike
    turns = [("user", "a"), ("user", ""), ("", "user"), ("assistant", "é" * 9), ("assistant", "b\n")]
    talks = [(n, [chance.choice(turns) for _ in range(chance.randrange(6))]) for n in range(-3, 90)]
    talks += [(n, talks[0][1] + turns * 5) for n in range(500, 540)] + [talks[-1]]
    table = spark.createDataFrame([(i, t, "x") for i, t in talks] + [(None, turns, "x")], ROWS).repartition(5)
    found = prefix_trie.prefix_trie(table).collect()
    assert sorted(map(tuple, found), key=str) == all_prefixes(talks)


def test_nulls_are_empty(spark):
    rows = [(1, [(None, "a")], "x"), (2, [("", "a")], "x"), (3, None, "x"), (4, [("b", None), ("b", "")], "x")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(tuple, found), key=str) == all_prefixes(
        [(1, [("", "a")]), (2, [("", "a")]), (3, []), (4, [("b", ""), ("b", "")])]
    )
    assert prefix_trie.prefix_trie(spark.createDataFrame([], ROWS)).collect() == []


def test_node_layouts_grow():
    root = Node(b"")
    for byte in range(256):
        insert(root, bytes([byte, 1]), Run(1, byte, None))
        labels = {16: 16, 17: 256, 48: 256, 49: None}.get(byte + 1, 0)
        if labels != 0:
            assert (labels and len(root.labels)) == labels
        assert all(root.child(b).run.least == b for b in range(byte + 1))
    insert(root, bytes([7]), Run(1, 999, None))
    assert root.child(7).run.least == 999 and root.child(7).child(1).run.least == 7
