"""Find and remove long passages that occur more than once, in one document or in several.

A repeat is any string of at least ``least`` bytes that starts at two or more
places. Repeats are found with enhanced suffix arrays whose common-prefix
intervals are scanned with a stack. One array over a whole corpus would not
fit anywhere, so the suffixes are first dealt out by content:

1. Every window of ``least`` bytes has a seed, the smallest hash of the
   ``seed`` bytes long strings in it. Equal windows have equal seeds, so they
   meet wherever they lie. Neighbouring windows mostly share their seed; such a
   run of windows is one segment of text, and only its hashes travel.
2. Seeds found once are dropped. Segments that are equal as a whole repeat as a
   whole and count once from here on.
3. The different segments of one seed get a suffix array. Where a seed has more
   than ``most`` of them (a line that millions of documents share), they are
   dealt out again by longer seeds. These hold some of the text around the line,
   so most segments part ways, and those that still meet have fewer windows left.
   The longest seed is the window itself; then only equal segments meet.

A repeat longer than a segment comes out in overlapping pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.common import whole_groups
from earshot.session import staged

LEAST = 400
SEED = 128
MOST = 250
# Windows of a text handled at once, so that a very long text needs no more memory than others.
SLICE = 1 << 18
DIVERSE = -1
_FACTOR = 0x9E3779B97F4A7C15


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd factor and of its inverse, modulo 2^64."""
    rising = np.full(n, _FACTOR, np.uint64)
    falling = np.full(n, pow(_FACTOR, -1, 2**64), np.uint64)
    rising[0] = falling[0] = 1
    return np.multiply.accumulate(rising), np.multiply.accumulate(falling)


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of every string of ``size`` bytes in ``text``."""
    rising, falling = _powers(max(len(text), SLICE + 4 * LEAST))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * rising[: len(text)], out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * falling[: len(text) - size + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def _runs(text: bytes, least: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one seed at one place: first byte, last byte + 1, seed.

    The leftmost of equal smallest hashes decides, so the choice depends on the
    window's own bytes alone.
    """
    hashes = _hashes(np.frombuffer(text, np.uint8), seed)
    place = np.uint64((1 << 20) - 1)
    least_of = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = least - seed + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least_of = np.minimum(least_of[:-step], least_of[step:])
        reach += step
    cuts = np.flatnonzero(least_of[1:] != least_of[:-1]) + 1
    first = np.concatenate([[0], cuts])
    last = np.concatenate([cuts, [len(least_of)]])
    return first, last + least - 1, hashes[(least_of[first] & place).astype(np.int64)].view(np.int64)


def _digest(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _segments(texts: DataFrame, keys: list[str], least: int, seed: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, starts, sizes, seeds, digests = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                for offset in range(0, len(text or b"") - least + 1, SLICE):
                    part = text[offset : offset + SLICE + least - 1]
                    first, end, values = _runs(part, least, seed)
                    rows.append(np.full(len(first), row))
                    starts.append(first + offset)
                    sizes.append(end - first)
                    seeds.append(values)
                    digests += [_digest(part[a:b]) for a, b in zip(first.tolist(), end.tolist())]
            if rows:
                owners = batch[keys].iloc[np.concatenate(rows)].reset_index(drop=True)
                yield owners.assign(
                    start=np.concatenate(starts),
                    size=np.concatenate(sizes),
                    seed=np.concatenate(seeds),
                    digest=np.array(digests, np.int64),
                )

    owner = ", ".join(f"{key} {texts.schema[key].dataType.simpleString()}" for key in keys)
    return texts.mapInPandas(cut, f"{owner}, start long, size int, seed long, digest long")


def _shared(one: bytes, other: bytes, least: int) -> int:
    """Length of the common prefix of two texts, 0 if it is below ``least``."""
    if one[:least] != other[:least]:
        return 0
    low, high = least, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[:middle] == other[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every maximal repeat of at least ``least`` bytes: its length and all ``(text, start)`` where it occurs.

    The suffixes are sorted, and the common prefixes of neighbours form nested
    intervals, each with all occurrences of one string. An interval whose
    occurrences all follow the same byte is part of a longer repeat and left
    out. The start of a text counts as a byte of its own.
    """
    at = [(text, start) for text, whole in enumerate(texts) for start in range(len(whole) - least + 1)]
    suffixes = [texts[text][start:] for text, start in at]
    order = sorted(range(len(at)), key=suffixes.__getitem__)
    before = [texts[text][start - 1] if start else DIVERSE for text, start in at]
    opened: list[list[int]] = []  # intervals not yet closed: length, first place in the order, byte before
    for place in range(1, len(order) + 1):
        last = order[place - 1]
        length = _shared(suffixes[last], suffixes[order[place]], least) if place < len(order) else 0
        first, left = place - 1, before[last]
        while opened and opened[-1][0] > length:
            closed, first, other = opened.pop()
            left = left if left == other else DIVERSE
            if left == DIVERSE:
                yield closed, [at[i] for i in order[first:place]]
        if opened and opened[-1][0] == length:
            opened[-1][2] = left if left == opened[-1][2] else DIVERSE
        elif length:
            opened.append([length, first, left])


_PART = "seed long, digest long, offset int, length int, repeat long"


def _by_suffix_array(segments: DataFrame, least: int) -> DataFrame:
    """Repeated parts of segments, from one suffix array per seed."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, group in whole_groups(batches, ["seed"]):
            contents, digests, seeds = rows["content"].tolist(), rows["digest"].tolist(), rows["seed"].tolist()
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(rows)]
            found = []
            for low, high in zip(bounds, bounds[1:]):
                for length, places in maximal_repeats(contents[low:high], least):
                    text, start = places[0]
                    repeat = _digest(contents[low + text][start : start + length])
                    found += [(seeds[low], digests[low + text], start, length, repeat) for text, start in places]
            yield pd.DataFrame(found, columns=["seed", "digest", "offset", "length", "repeat"])

    return segments.repartition("seed").sortWithinPartitions("seed").mapInPandas(scan, _PART)


def _same(one: DataFrame, other: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [one[key].eqNullSafe(other[key]) for key in keys])


def _repeats(texts: DataFrame, keys: list[str], least: int, seed: int, most: int) -> DataFrame:
    """All occurrences of repeats in ``texts``, which has ``keys`` and a binary ``text``."""
    found = staged(_segments(texts, keys, least, seed), "segments")
    often = staged(found.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"), "seeds")
    found = staged(found.join(often, "seed"), "shared-segments")
    place = F.struct(*keys, "start", "size")
    kinds = staged(
        found.groupBy("seed", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("one")), "kinds"
    )
    crowds = kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    wanted = staged(kinds.join(crowds, "seed").select("seed", "digest", "crowd", "one.*"), "wanted")
    content = F.substring(texts["text"], wanted["start"].cast("int") + 1, wanted["size"]).alias("content")
    segments = staged(
        texts.join(wanted, _same(texts, wanted, keys)).select("seed", "digest", "crowd", content), "contents"
    )
    crowded = (F.col("crowd") > most) & F.lit(seed < least)
    parts = _by_suffix_array(segments.where(~crowded).drop("crowd"), least)
    crowded = segments.where(crowded)
    if not crowded.isEmpty():
        outer = {"seed": "outer_seed", "digest": "outer_digest"}
        again = crowded.select(*[F.col(name).alias(new) for name, new in outer.items()], F.col("content").alias("text"))
        inner = _repeats(again, list(outer.values()), least, least - (least - seed) // 8, most)
        inner = inner.withColumnsRenamed({new: name for name, new in outer.items()})
        parts = parts.unionByName(inner.withColumn("offset", F.col("start").cast("int")).drop("start"))
    whole = kinds.where("copies > 1").select(
        "seed", "digest", F.lit(0).alias("offset"), F.col("one.size").alias("length"), F.col("digest").alias("repeat")
    )
    parts = staged(parts.unionByName(whole).distinct(), "repeated-parts")
    return found.join(parts, ["seed", "digest"]).select(
        *keys, (F.col("start") + F.col("offset")).alias("start"), "length", "repeat"
    )


_DOCUMENT = ["doc_id", "version"]


def _versions(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.hash("text").alias("version"), F.col("text").cast("binary").alias("text"))


def repeats(docs: DataFrame, least: int = LEAST, seed: int = SEED, most: int = MOST) -> DataFrame:
    """All occurrences of repeats: ``doc_id, version, start, length, repeat``, in bytes of the UTF-8 text.

    Rows with equal ``repeat`` and ``length`` hold the same text. ``version`` is a
    hash of the document's text, which tells apart documents that share an id.
    """
    return _repeats(_versions(docs), _DOCUMENT, least, seed, most)


def _cut(text: bytes, spans: list) -> tuple[bytes, int]:
    """``text`` without the bytes of ``spans``, and the number of runs that were removed."""
    kept, end, runs = [], 0, 0
    for start, length in sorted((span["start"], span["length"]) for span in spans):
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
        end = max(end, start + length)
    return b"".join([*kept, text[end:]]), runs


def remove_repeats(docs: DataFrame, least: int = LEAST, seed: int = SEED, most: int = MOST) -> DataFrame:
    """Every document without its repeated passages: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Each byte that lies in a string of ``least`` bytes that also starts
    elsewhere is removed, the first occurrence included. ``kept`` is binary, as
    a cut can fall inside a character. A null text counts as empty; documents
    shorter than ``least`` bytes stay whole. Only ``doc_id`` and ``text`` are
    read, so other columns may have any name.
    """
    spans = repeats(docs, least, seed, most).groupBy(*_DOCUMENT).agg(
        F.collect_set(F.struct("start", "length")).alias("spans")
    )
    texts = _versions(docs)
    both = texts.join(spans, _same(texts, spans, _DOCUMENT), "left").select(texts["doc_id"], "text", "spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"]]
            rests = [
                (text, 0) if spans is None else _cut(text, spans) for text, spans in zip(texts, batch["spans"])
            ]
            sizes = np.array([len(text) for text in texts], np.int64)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": sizes,
                    "n_removed": sizes - np.array([len(kept) for kept, _ in rests], np.int64),
                    "n_spans": np.array([runs for _, runs in rests], np.int64),
                    "kept": [kept for kept, _ in rests],
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return both.mapInPandas(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
