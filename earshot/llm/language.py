"""Language identification with bit-sliced Bloom filters over character n-grams.

All languages share one table of slots. A slot holds a bit per language, in as
many 64-bit masks as the languages need, so one look-up per hash returns every
language whose filter holds an n-gram.
A text's language is the one that knows the largest part of its n-grams, after
the part that its filter reports by mistake has been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAM = 4
SLOT_BITS = 20  # three slot numbers fit in one hash
HASHES = 3
MIX = np.uint64(0x9E3779B97F4A7C15)
MASK_BITS = 64

# ASCII characters other than letters, all of which separate words.
_SEPARATES = np.array([not chr(c).isalpha() for c in range(128)])


def grams(text: str) -> np.ndarray:
    """Hashes of the n-grams of a text whose inner characters are all in one word."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 128) & _SEPARATES[np.minimum(codes, 127)], 32, codes).astype(np.uint64)
    size = len(codes) - GRAM + 1
    if size < 1:
        return np.zeros(0, np.uint64)
    hashes, inner = np.zeros(size, np.uint64), np.ones(size, bool)
    for k in range(GRAM):
        part = codes[k : k + size]
        hashes = (hashes + part) * MIX
        if 0 < k < GRAM - 1:
            inner &= part != 32
    hashes = hashes[inner]
    return (hashes ^ (hashes >> np.uint64(32))) * MIX


def _holds(masks: np.ndarray, language: int) -> np.ndarray:
    """For each slot, whether the bit of a language is set."""
    return masks[language // MASK_BITS] & np.uint64(1 << language % MASK_BITS) != 0


@dataclass
class Languages:
    """Learned languages, most frequent first, and the slots of their filters, a row per mask."""

    names: list[str]
    slots: np.ndarray
    errors: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        filled = [np.mean(_holds(self.slots, k)) for k in range(len(self.names))]
        self.errors = np.array(filled) ** HASHES

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the part of the text's n-grams that it knows."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        hashes, last = grams(text), np.uint64((1 << SLOT_BITS) - 1)
        if not len(hashes):
            return self.names[0], 0.0
        masks = self.slots[:, hashes & last]
        for k in range(1, HASHES):
            masks = masks & self.slots[:, (hashes >> np.uint64(k * SLOT_BITS)) & last]
        hits = np.array([np.count_nonzero(_holds(masks, k)) for k in range(len(self.names))])
        known = (hits / len(hashes) - self.errors) / np.maximum(1 - self.errors, 1e-9)
        best = int(np.argmax(known))
        return self.names[best], float(np.clip(known[best], 0, 1))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found, times = np.unique(np.concatenate([grams(text) for text in texts]), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": times})


def learn(labelled: DataFrame, per_language: int = 2000, least: int = 3, share: float = 0.25) -> Languages:
    """Fit the filters to ``labelled(doc_id, text, lang)``.

    About ``per_language`` documents of each language are drawn by a hash of
    the id. A language's filter takes the n-grams seen at least ``least`` times
    in it whose frequency is at least ``share`` of that in any other language,
    so stray foreign passages do not count. What comes to the driver is bounded
    by the number of slots and masks.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    names = [row["lang"] for row in counts]
    slots = np.zeros((-(-len(names) // MASK_BITS), 1 << SLOT_BITS), np.uint64)
    if not names:
        return Languages(names, slots)
    number = (F.array_position(F.lit(names), F.col("lang")) - 1).cast("int")
    parts = F.lit([min(1.0, per_language / row["count"]) for row in counts])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.get(parts, number) * (1 << 20)
    seen = rows.where(drawn).select(number.alias("lang"), "text")
    seen = seen.mapInPandas(_count_grams, "lang int, gram long, n long")
    same_gram = Window.partitionBy("gram")
    per_gram = seen.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    per_gram = per_gram.withColumn("most", F.max("n").over(same_gram)).where(F.col("most") >= least).persist()
    totals = dict(map(tuple, per_gram.groupBy("lang").agg(F.sum("n")).collect()))
    total = F.get(F.lit([float(totals.get(k, 1)) for k in range(len(names))]), F.col("lang"))
    rated = per_gram.withColumn("rate", F.col("n") / total).withColumn("highest", F.max("rate").over(same_gram))
    last = (1 << SLOT_BITS) - 1
    places = [F.shiftrightunsigned("gram", k * SLOT_BITS).bitwiseAND(F.lit(last)) for k in range(HASHES)]
    mask = F.floor(F.col("lang") / MASK_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("lang") % MASK_BITS)
    filled = (
        rated.where((F.col("n") >= least) & (F.col("rate") >= share * F.col("highest")))
        .select(mask.alias("mask"), bit.alias("bits"), F.explode(F.array(*places)).alias("slot"))
        .groupBy("mask", "slot").agg(F.bit_or("bits").alias("bits")).toPandas()
    )
    per_gram.unpersist()
    at = filled["mask"].to_numpy(np.int64), filled["slot"].to_numpy(np.int64)
    slots[at] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return Languages(names, slots)


def identify(docs: DataFrame, languages: Languages, *columns: str | Column) -> DataFrame:
    """``columns``, ``lang_pred`` and ``score`` for every row of ``docs(text)``.

    The prediction is ``und`` for a null text and one without any letter, and
    wherever no language was learned. A text with letters but no known n-gram
    gets the most frequent language with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learned = shared.value
        for batch in batches:
            found = [learned.predict(text) for text in batch.pop("text")]
            yield batch.assign(lang_pred=[name for name, _ in found], score=[score for _, score in found])

    rows = docs.select(*columns, "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInPandas(run, ", ".join([*fields, "lang_pred string", "score double"]))
