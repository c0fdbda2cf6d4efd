"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from earshot.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The top over ``nodes`` and each node's siblings, from the bottom up."""
    siblings: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for leaf in under[own]:
                    siblings[leaf] += [nodes[other] for other in run if other != own]
        under = [[leaf for own in run for leaf in under[own]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout", [2, 3])
def test_matches_plain_tree(spark, fanout):
    sizes = {None: 1, "": 2, "B": 9, "a": 10, "é": 28, "z": 3, "ab": 1}
    rows = [
        (100 * i + j, source, None if j % 3 else "en", j, None if j == 5 else f"text {j}\n")
        for i, (source, size) in enumerate(sizes.items())
        for j in range(size)
    ]
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)
    found = {r.doc_id: r for r in manifest.prove(docs, fanout=fanout).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("proof"))
    ).withColumn("siblings", manifest.siblings_digest(F.col("proof"))).collect()}
    leaf = {
        row[0]: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)) for row in rows
    }
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf[r[0]] for r in rows if r[1] == s], fanout) for s in order}
    root, upper = climb([trees[s][0] for s in order], fanout)
    assert len(found) == len(rows)
    for source in order:
        for row, siblings in zip([r for r in rows if r[1] == source], trees[source][1]):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf[row[0]], trees[source][0], root)
            assert got.siblings == digest("".join(siblings + upper[order.index(source)]))
            assert got.folded == root


def test_odd_rows(spark):
    """No rows, one row, repeated rows, ids that are NULL, and columns named like the operator's own."""
    docs = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    assert manifest.prove(docs.limit(0)).count() == 0
    only = manifest.prove(docs).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    rows = [(None, "s", None, None, "x"), (2, "s", None, None, "y"), (2, "s", None, None, "y")]
    named = spark.createDataFrame(rows, SCHEMA).withColumns({"tree": F.lit(7), "position": F.lit(8), "n": F.lit(9)})
    found = manifest.prove(named, ["doc_id", "tree", "n"])
    assert found.columns[:3] == ["doc_id", "tree", "n"]
    assert found.where(manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 3
