"""Near-duplicate texts by SimHash fingerprints and a table of distances to reference fingerprints.

A fingerprint's Hamming distances to a few reference fingerprints say much
about where it lies: two fingerprints at distance d differ by at most d in
every such distance. The table holds the distances for each quarter of the
fingerprint as well. Two fingerprints that differ in at most three bits agree
in at least one of four quarters, so all distances of that quarter are equal:
those distances are the key that candidates are found by. Candidates whose
whole distances differ too much for any reference are dropped, and the bits of
the rest are compared. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.common import components, in_groups, local_roots, whole_groups
from earshot.session import staged

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
REFERENCES = 12
GROUP_SIZE = 512


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number; 0 for a text without words."""
    words = (text or b"").lower().split()  # both treat ASCII only
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, total, SHINGLES_AT_ONCE):
        some = islice(shingles, SHINGLES_AT_ONCE)
        count = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, some, repeat(SEED)), "<u8", count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, words_per_shingle) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.uint64).view(np.int64)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(run, "doc_id long, fingerprint long")


def _references() -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(b"reference %d" % k) for k in range(REFERENCES)], np.uint64)


def _quarter_keys(fingerprint: str) -> Column:
    """The distances of each quarter to all references: five bits each, so twelve fill a number."""
    keys = []
    for quarter in range(4):
        mask = 0xFFFF << (16 * quarter)
        key = F.lit(0).cast("long")
        for k, reference in enumerate(_references().tolist()):
            part = F.col(fingerprint).bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(reference & mask)))
            key = key.bitwiseOR(F.shiftleft(F.bit_count(part).cast("long"), 5 * k))
        keys.append(F.struct(F.lit(quarter).alias("quarter"), key.alias("distances")))
    return F.array(*keys)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _links_in(rows: pd.DataFrame, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows; ``group`` numbers the groups of adjacent rows."""
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    own, mixed = rows["own"].to_numpy(), (rows["low"] != rows["high"]).to_numpy()
    table = np.bitwise_count(prints[:, None] ^ _references()[None, :]).astype(np.int8)
    found, left, step = [], np.arange(len(rows)), 1
    while True:
        left = left[left + step < len(rows)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        met = left[~mixed[left] | (own[left] != own[left + step])]
        met = met[np.abs(table[met] - table[met + step]).max(axis=1, initial=0) <= max_bits]
        met = met[np.bitwise_count(prints[met] ^ prints[met + step]) <= max_bits]
        found.append((met, met + step))
        step += 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)`` links that join all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Links inside one group of candidates are thinned to a star per component,
    so a large group of near copies adds a row per member, not per pair.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("four quarters find links of at most three bits")
    keys = ["quarter", "distances"]
    items = prints.select("fingerprint", F.explode(_quarter_keys("fingerprint")).alias("key")).select(
        "fingerprint", "key.*"
    )
    group_keys = [*keys, "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, group in whole_groups(batches, group_keys):
            left, right = _links_in(rows, group, max_bits)
            root = local_roots(len(rows), left, right)
            member = np.flatnonzero(root != np.arange(len(rows)))
            value = rows["fingerprint"].to_numpy()
            yield pd.DataFrame({"a": value[member], "b": value[root[member]]})

    dealt = in_groups(items, keys, "fingerprint", GROUP_SIZE)
    return dealt.repartition(*group_keys).sortWithinPartitions(*group_keys).mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Null and empty
    texts have fingerprint zero, which links like any other. Rows that repeat
    an id each get a row. Null ids never name a component unless it has no
    other. Other columns are ignored; an empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = staged(components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint"), "roots")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = staged(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-names")
    named = staged(placed.join(names, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group of near duplicates, with all columns.

    Only the ids to drop are joined back. Rows that share an id stay or go
    together; a null id goes when its group has another.
    """
    found = near_duplicates(docs, words_per_shingle, max_bits)
    copies = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("copy"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    kept = rows.join(staged(copies.distinct(), "copies"), F.col("row.doc_id").eqNullSafe(F.col("copy")), "left_anti")
    return kept.select("row.*")
