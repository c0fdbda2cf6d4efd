"""The prefix trie against a plain one, with batches so small that most nodes span several."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from earshot.llm import prefixes


def plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            *below(node),
            sha256(",".join(str(i) for i in ids if len(talks[i]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in list(members.items())
    }


@pytest.mark.parametrize("batch", [1, 5, 10_000])
def test_matches_plain_trie(spark, batch):
    """Turns are made up for the test."""
    draw = random.Random(3)
    turns = [(role, text) for role in ("user", "") for text in ("", "hé", "one", "two\n")]
    talks = {i: [draw.choice(turns[: 1 + i % 8]) for _ in range(draw.randrange(5))] for i in range(150)}
    talks |= {i: [("user", "same"), ("assistant", "again")] for i in range(200, 240)}
    rows = [(i, n or None, role or None, text or None) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        found = [tuple(row) for row in prefixes.prefix_trie(table, ids).collect()]
    finally:
        spark.conf.set(setting, before)
    assert len(found) == len(set(found))
    assert set(found) == plain(talks)


def test_every_node_layout():
    """Keys that differ in one byte make a node grow through all its layouts."""
    tree = prefixes.Node(b"")
    keys = [bytes([7, byte, 1]) for byte in random.Random(1).sample(range(256), 256)]
    rooms = []
    for value, key in enumerate(keys):
        tree.insert(key, value)
        rooms.append(tree.branches.get(7).branches.room)
    assert sorted(set(rooms)) == [4, 16, 48, 256]
    assert [tree.branches.get(7).branches.get(key[1]).value for key in keys] == list(range(256))


def test_odd_rows(spark):
    """No rows; rows without an id; turns that share a number."""
    schema = "conv_id long, turn long, role string, text string, node int"
    empty = spark.createDataFrame([], schema)
    assert prefixes.prefix_trie(empty).count() == 0
    rows = [(None, 0, "user", "lost", 1), (1, 0, "user", "a", 2), (1, 0, "user", "b", 3), (2, 0, "user", "b", 4), (2, 0, "user", "a", 5)]
    found = prefixes.prefix_trie(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
