"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by the pivots (reference vectors) nearest to it, in
order of their distance. Near duplicates share most of them, and above all the
nearest. An inverted list per pivot holds the vectors that it is one of the
nearest pivots of. Vectors that meet in a list and share enough pivots are
candidates, and their cosine is then computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.common import components, in_groups, local_roots
from earshot.session import staged

LIST_BLOCK = 512
# Pivots are held by the driver and by every task, so their number is bounded.
MOST_PIVOTS = 8192
# A vector is in the lists of this many of its pivots, the nearest.
LISTS = 4


def _usable() -> F.Column:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    )


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps the squares in range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, at_least: int = 64, apart: float = 0.8) -> list[np.ndarray]:
    """Pivots drawn from the data by a hash of the id: about the square root of the row count, at most MOST_PIVOTS.

    So a list grows more slowly than the data. A drawn vector whose cosine with
    an earlier pivot exceeds ``apart`` is passed over: many pivots within one
    large group of near copies would order its members by chance.
    """
    count, rows = at_least, vectors.count()
    while count * count < rows and count < MOST_PIVOTS:
        count *= 2
    drawn = vectors.orderBy(F.xxhash64("node"), "node").limit(2 * count).select("embedding").collect()
    pivots: list[np.ndarray] = []
    chosen: dict[int, np.ndarray] = {}
    filled: dict[int, int] = {}
    for (vector,) in drawn:
        unit = np.array(vector, np.float64)
        unit /= np.linalg.norm(unit)
        size = len(unit)
        near = chosen.setdefault(size, np.zeros((count, size)))
        known = filled.get(size, 0)
        if len(pivots) < count and (near[:known] @ unit).max(initial=-1) <= apart:
            near[known], filled[size] = unit, known + 1
            pivots.append(unit)
    return pivots


def _nearest(pivots: list[np.ndarray], prefix: int):
    """A task that adds to each vector its nearest pivots, the nearest first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby("width"):
                fitted = np.zeros((len(pivots), width))
                for k, pivot in enumerate(pivots):
                    fitted[k, : min(width, len(pivot))] = pivot[:width]
                length = np.linalg.norm(fitted, axis=1, keepdims=True)
                near = _unit(rows["embedding"]) @ (fitted / np.where(length > 0, length, 1)).T
                some = np.argpartition(-near, prefix - 1, axis=1)[:, :prefix]
                rank = np.argsort(-np.take_along_axis(near, some, axis=1), axis=1, kind="stable")
                nearest = np.take_along_axis(some, rank, axis=1)
                yield rows.assign(pivots=list(nearest.astype(np.int32)))

    return run


def _holds(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the sorted ``known`` values each row of ``values`` holds, as 0 and 1."""
    has = np.zeros((len(values), len(known) + 1), np.float32)
    place = np.searchsorted(known, values)
    place[np.append(known, known[-1:] + 1 if len(known) else 0)[place] != values] = len(known)
    has[np.arange(len(values))[:, None], place] = 1
    return has[:, : len(known)]


def _links(similarity: float, shared: int):
    """A task that links the vectors of one group of one list."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        near = np.ones((len(rows), len(rows)), bool)
        if shared:
            pivots = np.stack(rows["pivots"].to_numpy())
            has = _holds(pivots, np.unique(pivots))
            near = has @ has.T >= shared
            # A pair belongs to the first list that it shares, so it is counted once.
            lists = pivots[:, :LISTS]
            earlier = np.unique(lists[lists < rows["list"].iloc[0]])
            if len(earlier):
                has = _holds(lists, earlier)
                near &= has @ has.T == 0
        own = rows["own"].to_numpy()
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            near &= own[:, None] != own[None, :]
        np.fill_diagonal(near, False)
        if near.any():
            unit = _unit(rows["embedding"])
            near &= unit @ unit.T >= similarity
            near &= near.T
        left, right = np.nonzero(near)
        root = local_roots(len(rows), left, right)
        node = rows["node"].to_numpy()
        out = pd.DataFrame({"node": node, "links": near @ rows["copies"].to_numpy(), "root": node[root]})
        return out[out["links"] > 0]

    return run


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = 0.98, prefix: int = 8, shared: int = 3
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``vectors(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least
    ``similarity``. ``component_id`` is the smallest vec_id reachable by links.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, as do rows with a null label or id; vectors of different
    lengths never link. Equal vectors are compared once and counted as often
    as they occur. Only vectors that share a list and at least ``shared`` of
    their ``prefix`` nearest pivots are compared. A few pairs close to the limit
    miss each other so. With ``shared=0`` every pair of a label is compared,
    which finds all links at a cost that grows with the square of the rows.
    """
    usable = vectors.select("vec_id", "embedding", "label").where(_usable())
    classes = staged(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("width", F.size("embedding")),
        "vector-classes",
    )
    pivots = choose_pivots(classes) if shared else []
    found = staged(_found(classes, pivots, similarity, prefix, shared), "vector-links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = staged(
        classes.join(counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        ),
        "vector-components",
    )
    rows = vectors.select("vec_id", "embedding", "label")
    known = F.col("vec_id").isNotNull()
    return (
        rows.join(placed, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
            F.when(known, F.coalesce("component_id", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _found(
    classes: DataFrame, pivots: list[np.ndarray], similarity: float, prefix: int, shared: int
) -> DataFrame:
    classes = classes.withColumn("node", F.col("node").cast("long"))
    if shared == 0 or len(pivots) <= prefix:
        # So few pivots tell nothing apart: all vectors of a label share one list.
        shared, lists = 0, classes.withColumn("list", F.lit(0))
    else:
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in classes.schema)
        described = classes.mapInPandas(_nearest(pivots, prefix), f"{columns}, pivots array<int>")
        lists = described.withColumn("list", F.explode(F.slice("pivots", 1, LISTS)))
    keys = ["label", "width", "list"]
    groups = in_groups(lists, keys, "node", LIST_BLOCK).groupBy(*keys, "low", "high")
    return groups.applyInPandas(_links(similarity, shared), "node long, links long, root long")
