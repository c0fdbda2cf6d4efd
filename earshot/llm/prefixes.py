"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A turn becomes an id of fixed width, the first 16 bytes of a hash of its role
and text, read as a big-endian number. A conversation is the string of its
turns' ids. Sorted by these strings, conversations with a common opening are
neighbours. Each batch of the sorted rows fills an adaptive radix tree, whose
nodes compress shared bytes and grow with their number of branches. Only
depths at the end of a turn are nodes of the trie.

Nodes on the way to a batch's first or last conversation may go on in the
batches beside it. Only these few are merged across batches, so an opening
that any share of all conversations begins with is still counted in parallel.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import staged

WIDTH = 16


class Branches:
    """Child nodes by their next byte, in a layout that grows with their number.

    Up to 4 or 16 children lie beside a sorted list of their bytes, up to 48
    behind an index of all 256 bytes, and more have one place for each byte.
    """

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self) -> None:
        self.room, self.bytes, self.nodes = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.room == 256:
            return self.nodes[byte]
        at = self.bytes.find(byte) if self.room <= 16 else self.bytes[byte] - 1
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        if self.room < 256 and len(self.nodes) == self.room:
            self._grow()
        if self.room == 256:
            self.nodes[byte] = node
        elif self.room == 48:
            self.nodes.append(node)
            self.bytes[byte] = len(self.nodes)
        else:
            at = bisect_left(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)

    def _grow(self) -> None:
        if self.room == 4:
            self.room = 16
        elif self.room == 16:
            index = bytearray(256)
            for at, byte in enumerate(self.bytes):
                index[byte] = at + 1
            self.room, self.bytes = 48, index
        else:
            self.room, self.nodes = 256, [self.nodes[at - 1] if at else None for at in self.bytes]

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """Bytes that all keys below share, the value of the key that ends here, and the branches after them."""

    __slots__ = ("shared", "value", "branches")

    def __init__(self, shared: bytes, value: int | None = None) -> None:
        self.shared, self.value, self.branches = shared, value, Branches()

    def insert(self, key: bytes, value: int) -> None:
        node, at = self, 0
        while True:
            if not key.startswith(node.shared, at):
                node._split(next(i for i, byte in enumerate(node.shared) if key[at + i : at + i + 1] != bytes([byte])))
            at += len(node.shared)
            if at == len(key):
                node.value = value
                return
            child = node.branches.get(key[at])
            if child is None:
                node.branches.add(key[at], Node(key[at + 1 :], value))
                return
            node, at = child, at + 1

    def _split(self, at: int) -> None:
        lower = Node(self.shared[at + 1 :], self.value)
        lower.branches = self.branches
        byte, self.shared, self.value, self.branches = self.shared[at], self.shared[:at], None, Branches()
        self.branches.add(byte, lower)


def _outline(tree: Node) -> list[list]:
    """Trie nodes of a radix tree, parents first: depth, place of the parent, value of the key that ends there."""
    found: list[list] = [[0, None, None]]
    stack = [(tree, 0, 0)]
    while stack:
        node, start, parent = stack.pop()
        end = start + len(node.shared)
        for depth in range(found[parent][0] + 1, end // WIDTH + 1):
            found.append([depth, parent, None])
            parent = len(found) - 1
        if node.value is not None:
            found[parent][2] = node.value
        stack += [(child, end + 1, parent) for child in node.branches]
    return found


_PART = """depth int, conv_id long, parent_id long, parent binary, node binary, paths array<long>, n_convs long,
    n_children long, n_leaves long, saved long, size long, first_end long, ends string"""


def _trace(batch: pd.DataFrame, path: int) -> Iterator[tuple]:
    """The trie nodes of one batch of conversations sorted by key and id.

    Nodes on the path to the first or the last key stay open: they carry the
    hash of their key, count only what lies in closed nodes below them, and
    list the ids of the conversations that end there instead of their hash.
    """
    keys, members, sizes = [], [], []
    for key, rows in groupby(zip(batch["key"], batch["conv_id"], batch["sizes"]), lambda row: row[0]):
        rows = list(rows)
        keys.append(key)
        members.append([conv_id for _, conv_id, _ in rows])
        sizes.append(rows[0][2])
    tree = Node(b"")
    for value, key in enumerate(keys):
        tree.insert(key, value)
    outline = _outline(tree)
    paths: dict[int, list[int]] = {}
    for value, number in ((0, path), (len(keys) - 1, path + 1)):
        node = next(i for i, (_, _, end) in enumerate(outline) if end == value)
        while node is not None:
            paths.setdefault(node, []).append(number)
            node = outline[node][1]

    total = len(outline)
    convs, lowest, below = [0] * total, [None] * total, list(range(total))
    children, leaves, saved = [0] * total, [0] * total, [0] * total
    for i in range(total - 1, -1, -1):
        depth, parent, value = outline[i]
        if value is not None:
            convs[i] += len(members[value])
            lowest[i] = min(members[value][0], members[value][0] if lowest[i] is None else lowest[i])
            below[i] = value
        if i not in paths:
            leaves[i] = leaves[i] or 1
            saved[i] += (convs[i] - 1) * int(sizes[below[i]][depth - 1])
        if parent is not None:
            convs[parent] += convs[i]
            lowest[parent] = lowest[i] if lowest[parent] is None else min(lowest[parent], lowest[i])
            below[parent] = below[i]
            children[parent] += i not in paths
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]

    marks = {i: hashlib.sha256(keys[below[i]][: WIDTH * outline[i][0]]).digest() for i in paths}
    for i, (depth, parent, value) in enumerate(outline):
        ids = members[value] if value is not None else []
        ends = ",".join(map(str, ids))
        yield (
            depth,
            lowest[i],
            None if parent is None or parent in paths else lowest[parent],
            marks.get(parent),
            marks.get(i),
            paths.get(i),
            convs[i],
            children[i],
            leaves[i],
            saved[i],
            int(sizes[below[i]][depth - 1]) if depth else 0,
            ids[0] if ids else None,
            ends if i in paths else hashlib.sha256(ends.encode()).hexdigest(),
        )


def _trace_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    path = TaskContext.get().partitionId() << 32
    columns = [field.split()[0] for field in _PART.split(",")]
    for batch in batches:
        if len(batch):
            yield pd.DataFrame(list(_trace(batch, path)), columns=columns).astype(
                {"conv_id": "Int64", "parent_id": "Int64", "first_end": "Int64"}
            )
            path += 2


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hash per node over its lists of ids, which arrive in order; only the hash's state is held."""
    node, state = None, None
    for batch in batches:
        done = []
        for mark, ends in zip(batch["node"], batch["ends"]):
            if mark == node:
                state.update(b"," + ends.encode())
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = mark, hashlib.sha256(ends.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def _merge_open(parts: DataFrame) -> DataFrame:
    """Nodes that several batches share, with everything below them counted."""
    sums = parts.groupBy("node").agg(
        F.max("depth").alias("depth"),
        F.max("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")],
        F.max("size").alias("size"),
        F.min(F.array_min("paths")).alias("home"),
    )
    sums = staged(sums, "open-nodes")
    branches = sums.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    sums = sums.join(branches, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # Each node hands its own share to all nodes above it, along one of the paths it lies on.
    own = sums.select(
        "node",
        "home",
        F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("spared"),
    )
    steps = parts.select("node", "depth", F.explode("paths").alias("path")).join(own, "node")
    upwards = Window.partitionBy("path").orderBy(F.col("depth").desc())
    at_home = F.col("path") == F.col("home")
    handed = steps.select(
        "node",
        *[F.sum(F.when(at_home, F.col(name)).otherwise(0)).over(upwards).alias(name) for name in ("leaf", "spared")],
    )
    handed = handed.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("spared").alias("spared"))
    ends = parts.where(F.col("first_end").isNotNull()).select("node", "first_end", "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "first_end")
    ends = ends.select("node", "ends").mapInPandas(_hash_ends, "node binary, ends_sha256 string")
    return (
        sums.join(handed, "node")
        .join(ends, "node", "left")
        .withColumn("n_leaves", F.col("n_leaves") + F.col("leaf"))
        .withColumn("saved", F.col("saved") + F.col("spared"))
        .withColumn("ends", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of ``turns(conv_id, turn, role, text)``.

    A node stands for the conversations that begin with the same ``depth``
    turns; ``conv_id`` is the smallest of them and, with ``depth``, the node's
    key. ``parent_conv_id`` is that of the node one turn shorter. ``n_convs``
    counts the conversations, ``n_children`` the next different turns,
    ``n_leaves`` the nodes below (or here) without children. ``saved_tokens``
    is what storing shared turns once saves in the node's subtree, in code
    points. ``ends_sha256`` is the hash of the ids of the conversations that
    end at the node, ascending and joined by commas.

    Turns are ordered by number, NULL first, and those with the same number by
    content. A NULL role or text counts as empty. Rows without ``conv_id`` are
    left out. ``conversations(conv_id)`` may name further conversations, which
    have no turns and end at the root. Without any conversation there is no
    row. Other columns are not read. A conversation's ids, not its texts, must
    fit into a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", F.substring(F.sha2(content, 256), 1, 2 * WIDTH).alias("id"), F.length(text).alias("size"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(None).alias("turn"))
        rows = rows.unionByName(named)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    keys = whole.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("sizes"))
    ordered = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = staged(ordered.mapInPandas(_trace_all, _PART), "trie-parts")
    merged = staged(_merge_open(parts.where(F.col("node").isNotNull())), "merged-nodes")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    closed = parts.where(F.col("node").isNull())
    columns = ["conv_id", "depth", "parent_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    below_open = closed.where(F.col("parent").isNotNull()).unionByName(merged, allowMissingColumns=True)
    below_open = below_open.join(parents, "parent", "left").withColumn("parent_id", F.col("above"))
    trie = closed.where(F.col("parent").isNull()).select(*columns).unionByName(below_open.select(*columns))
    return trie.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
