"""What the corpus operators share: staged tables, even groups for pair work, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import staged

# Words are runs of anything but a space, tab, line feed, vertical tab, form feed or carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def in_groups(items: DataFrame, keys: list[str], spread_by: str, size: int) -> DataFrame:
    """Deal items into groups in which every two items of one key meet exactly once.

    A key with more than ``size`` items is cut into blocks, and each pair of
    blocks forms a group, so no group outgrows about twice ``size`` however
    hot its key is. Adds ``low`` and ``high`` (the group's two blocks, equal
    when a block meets itself) and ``own`` (the item's block). Within a group
    of two different blocks only items of different blocks are to be compared.
    """
    counted = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size)
    hot = staged(counted.select(*keys, F.ceil(F.col("n") / size).cast("int").alias("blocks")), "hot-keys")
    dealt = items.join(hot, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(spread_by), F.col("blocks")).cast("int")
    met = dealt.withColumn("own", own).withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return (
        met.withColumn("low", F.least("own", "met"))
        .withColumn("high", F.greatest("own", "met"))
        .drop("met", "blocks")
    )


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Re-cut the batches of a partition sorted by ``keys`` so that no group is split.

    Yields the rows with a group number for each. Memory holds one batch and
    one unfinished group.
    """
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        number = _group_numbers(rows, keys)
        done = int(np.searchsorted(number, number[-1])) if len(rows) else 0
        rest = rows.iloc[done:]
        if done:
            yield rows.iloc[:done], number[:done]
    if rest is not None and len(rest):
        yield rest, np.zeros(len(rest), np.int64)


def _group_numbers(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    changed = np.zeros(len(rows), bool)
    for key in keys:
        values = rows[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(changed)


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest position it reaches over the links left-right."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``links(a, b)``: root is the smallest it reaches.

    Alternates two steps until nothing changes. First every node hands its
    larger neighbours to the smallest node it knows; then it hands its smaller
    neighbours to the smallest of them. A chain shrinks to a star in a number
    of rounds that grows with the logarithm of its length. Nothing is
    collected; each round is staged.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("up"), F.least("a", "b").alias("down"))
        .where(F.col("up") > F.col("down"))
        .distinct(),
        "links",
    )
    digest = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("up", "down"))).first()
        if now == digest or now[0] == 0:
            return edges.select(F.col("up").alias("node"), F.col("down").alias("root")).unionByName(
                edges.select(F.col("down").alias("node"), F.col("down").alias("root")).distinct()
            )
        digest = now
        lower = staged(edges.groupBy(F.col("up").alias("down")).agg(F.min("down").alias("lowest")), "lower")
        handed = edges.join(lower, "down", "left").select("up", F.coalesce("lowest", "down").alias("down"))
        handed = staged(handed.distinct(), "handed")
        least = staged(handed.groupBy("up").agg(F.min("down").alias("lowest")), "least")
        edges = staged(
            handed.join(least, "up")
            .select(
                F.when(F.col("down") == F.col("lowest"), F.col("up")).otherwise(F.col("down")).alias("up"),
                F.col("lowest").alias("down"),
            )
            .distinct(),
            "links",
        )

