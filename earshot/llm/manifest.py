"""A Merkle manifest of a data set: one root hash, and for every document the proof that leads to it.

A document's leaf is a hash of its fields. The leaves of each source, in order
of their ids, form a tree in which ``fanout`` neighbouring nodes share a
parent, and the tops of all sources form a tree above them. Each level is one
conditional aggregation that spreads a parent's children into ``fanout`` slot
columns. Concatenating the slots gives what the parent hashes; leaving out a
node's own slot gives its siblings.

No source is sorted in one task: places come from a range-partitioned sort and
the counts of its partitions, so a source may hold any share of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import staged

FANOUT = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_TOP = ["tree", "n", "position", "node"]


def leaf(*fields: Column) -> Column:
    """Hash of a row: each field as text after its length in bytes, NULL as a dash."""
    texts = [field.cast("string") for field in fields]
    marked = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in marked]), 256)


def fold(start: Column, proof: Column) -> Column:
    """The root that ``start`` leads to when it is hashed with its siblings, level by level."""
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """Hash of all siblings of a proof, from the leaf up and from left to right."""
    steps = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree`` by ``order``, and the tree's number of rows ``n``."""
    keys = ["tree", *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = staged(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftright("row", 33).alias("part")
    runs = ordered.groupBy("tree", part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("first")
    runs = staged(runs.select("tree", "part", before.alias("shift"), F.sum("rows").over(whole).alias("n")), "runs")
    return (
        ordered.withColumn("part", part)
        .join(runs, ["tree", "part"])
        .withColumn("position", F.col("row") + F.col("shift"))
        .drop("part", "row", "shift")
    )


def _parent(fanout: int) -> Column:
    return F.floor(F.col("position") / fanout).cast("long")


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level with their children in slots, and the top of every tree."""
    most = nodes.agg(F.max("n")).first()[0] or 0
    nodes = nodes.select(*_TOP)
    levels, tops, width = [], nodes.where("n = 1"), 1
    while width < most:
        slot = F.pmod("position", F.lit(fanout))
        children = [F.max(F.when(slot == i, F.col("node"))).alias(f"slot{i}") for i in range(fanout)]
        parents = nodes.where(F.col("n") > width).groupBy("tree", "n", _parent(fanout).alias("position")).agg(*children)
        joined = F.concat_ws("", *[f"slot{i}" for i in range(fanout)])
        level = staged(parents.withColumn("node", F.sha2(joined, 256)), "manifest-level")
        levels.append(level)
        width *= fanout
        nodes = level.select(*_TOP)
        tops = tops.unionByName(nodes.where(F.col("n") <= width))
    return levels, staged(tops, "manifest-tops")


def _step(slot: int, fanout: int) -> Column:
    """The siblings on both sides of a slot."""
    before, after = [f"slot{i}" for i in range(slot)], [f"slot{i}" for i in range(slot + 1, fanout)]
    return F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with their proofs: that of the parent, behind the siblings in the parent's other slots.

    ``tops`` gives the proof from the top of each tree onwards and its own hash, ``top``.
    """
    known = None
    for depth in range(len(levels), 0, -1):
        width = fanout**depth
        ended = tops.where((F.col("n") <= width) & (F.col("n") > width // fanout))
        known = ended if known is None else known.unionByName(ended)
        known = levels[depth - 1].drop("n", "node").join(known, ["tree", "position"])
        if depth > 1:
            places = [
                F.when(
                    F.col(f"slot{i}").isNotNull(),
                    F.struct(
                        (F.col("position") * fanout + i).alias("position"),
                        F.concat(F.array(_step(i, fanout)), "proof").alias("proof"),
                    ),
                )
                for i in range(fanout)
            ]
            child = F.explode(F.array_compact(F.array(*places))).alias("child")
            known = known.select("tree", "n", "top", child).select("tree", "n", "top", "child.*")
    alone = leaves.where("n = 1").join(tops.drop("n", "position"), "tree")
    if known is None:
        return alone
    slot = F.pmod("place", F.lit(fanout))
    own = F.coalesce(*[F.when(slot == i, _step(i, fanout)) for i in range(fanout)])
    under = leaves.where("n > 1").withColumn("place", F.col("position")).withColumn("position", _parent(fanout))
    proven = under.join(known.drop("n"), ["tree", "position"]).withColumn("proof", F.concat(F.array(own), "proof"))
    return proven.withColumn("position", F.col("place")).select(*alone.columns).unionByName(alone)


def prove(docs: DataFrame, keep: list[str] | None = None, fields: list[str] = FIELDS, fanout: int = FANOUT) -> DataFrame:
    """The columns ``keep`` of every document (``doc_id`` by default), with ``leaf, subroot, root, proof``.

    ``docs`` needs ``doc_id``, ``source`` and the ``fields`` that the leaf
    covers; a NULL in any of them is a value of its own. ``subroot`` is the top
    of the document's source and ``root`` that of the whole table. ``proof``
    holds the siblings ``before`` and ``after`` the node on every level;
    ``fold(leaf, proof)`` gives the root again. Sources are ordered by their
    UTF-8 bytes, NULL first. Rows that share an id are ordered by their leaves.
    An empty table has no rows and no root.
    """
    # The mark keeps the order of the sources and gives NULL the first place.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    kept = F.struct(*(keep or ["doc_id"])).alias("kept")
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf(*[F.col(f) for f in fields]).alias("node"), kept)
    leaves = _placed(leaves, ["doc_id", "node"])
    levels, tops = _climb(leaves, fanout)
    sources = tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node", F.col("n").alias("leaves"))
    sources = _placed(sources, ["source"])
    upper, root = _climb(sources, fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = root.select("tree", "n", F.lit(0).cast("long").alias("position"), F.col("node").alias("top"), nothing.alias("proof"))
    above = _descend(sources, upper, root, fanout)
    above = above.select(
        F.col("source").alias("tree"),
        F.col("leaves").alias("n"),
        F.lit(0).cast("long").alias("position"),
        F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"),
        "proof",
    )
    proven = _descend(leaves, levels, staged(above, "manifest-sources"), fanout)
    return proven.select("kept.*", F.col("node").alias("leaf"), "top.subroot", "top.root", "proof")
