"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field beside them.

The patterns find what is certainly an e-mail address, IP address, card number
or phone number. The field learns from their finds what such entities look like
as whole spans, and scores every candidate span near digits and @ signs. A
dynamic programme over spans of bounded length then chooses boundaries and
kinds together, which also finds entities that miss a pattern narrowly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start int, end int, by string>>"
FEATURES = 1 << 12
MAX_ATOMS = 16

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]+")
_SPACE = re.compile(r"\s")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the Luhn check."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _octets(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    taken = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            taken = domain.end()
            yield start, taken


def patterns(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the fixed patterns find, in order; kinds are positions in KINDS."""
    found = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _octets(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of adjacent words that hold a digit or an @ sign."""
    start = end = -1
    for mark in _MARK.finditer(text):
        if mark.start() < end:
            continue
        first = mark.start()
        floor = max(end, 0)
        while first > floor and not text[first - 1].isspace():
            first -= 1
        space = _SPACE.search(text, mark.end())
        last = space.start() if space else len(text)
        if start >= 0 and first - end <= 1:
            end = last
            continue
        if start >= 0:
            yield start, end
        start, end = first, last
    if start >= 0:
        yield start, end


class Candidates:
    """The candidate spans of one region, as atoms from and to, with their features."""

    def __init__(self, region: str) -> None:
        self.at = [m.start() for m in _ATOM.finditer(region)] + [len(region)]
        atoms = [region[a:b] for a, b in zip(self.at, self.at[1:])]
        shape = ["9" if a[0] in "0123456789" else "a" if a[0].isalpha() else a[0] for a in atoms]
        self.first, self.last, features = [], [], []
        for i, own in enumerate(shape):
            if own not in "9a+(":
                continue
            before = shape[i - 1] if i else " "
            for j in range(i + 1, min(i + MAX_ATOMS, len(atoms)) + 1):
                if shape[j - 1] not in "9a":
                    continue
                span = region[self.at[i] : self.at[j]]
                if "@" not in span and sum(len(a) for a, s in zip(atoms[i:j], shape[i:j]) if s == "9") < 4:
                    continue
                after = shape[j] if j < len(atoms) else " "
                self.first.append(i)
                self.last.append(j)
                features.append(_features(span, "".join(shape[i:j]), before, after))
        self.features = np.array(features, np.int64).reshape(-1, 7)


def _features(span: str, shape: str, before: str, after: str) -> list[int]:
    """What a whole span shows: its shape, length in digits, validity and surroundings."""
    digits, classes = _digits(span), "".join(sorted(set(shape)))
    valid = (
        "@" in span and _DOMAIN.search(span) is not None,
        shape == "9.9.9.9" and _octets(span),
        14 <= len(digits) <= 19 and luhn(digits),
        10 <= len(digits) <= 15,
    )
    named = ("", f"s{shape}", f"c{classes}", f"n{len(digits)}{classes}", f"v{valid}{classes}", f"b{before}{shape[0]}", f"a{shape[-1]}{after}")
    return [zlib.crc32(name.encode()) % FEATURES for name in named]


@dataclass
class Field:
    """A trained field: a weight for every feature and kind."""

    weights: np.ndarray

    def _sums(self, spans: Candidates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by span and kind, and the log sums of all ways up to and from each atom."""
        scores = self.weights[spans.features].sum(axis=1)
        joint = np.logaddexp.reduce(scores, axis=1).tolist()
        atoms = len(spans.at)
        ahead, behind = [0.0] * atoms, [0.0] * atoms
        order = sorted(range(len(joint)), key=spans.last.__getitem__)
        k = 0
        for j in range(1, atoms):
            total = ahead[j - 1]
            while k < len(order) and spans.last[order[k]] == j:
                total = _add(total, ahead[spans.first[order[k]]] + joint[order[k]])
                k += 1
            ahead[j] = total
        k = len(joint) - 1  # spans are built in order of their first atom
        for i in range(atoms - 2, -1, -1):
            total = behind[i + 1]
            while k >= 0 and spans.first[k] == i:
                total = _add(total, behind[spans.last[k]] + joint[k])
                k -= 1
            behind[i] = total
        return scores, np.array(ahead), np.array(behind)

    def odds(self, spans: Candidates) -> np.ndarray:
        """The probability of every span and kind."""
        scores, ahead, behind = self._sums(spans)
        return np.exp(scores + (ahead[spans.first] + behind[spans.last] - ahead[-1])[:, None])

    def best(self, spans: Candidates) -> list[tuple[int, int]]:
        """Span and kind numbers of the likeliest way to cut the region."""
        scores = self.weights[spans.features].sum(axis=1)
        kind, top = scores.argmax(axis=1), scores.max(axis=1).tolist()
        ending: dict[int, list[int]] = {}
        for k, j in enumerate(spans.last):
            ending.setdefault(j, []).append(k)
        value, chosen = [0.0], [-1]
        for j in range(1, len(spans.at)):
            options = [(value[j - 1], -1)] + [(value[spans.first[k]] + top[k], k) for k in ending.get(j, ())]
            highest = max(options)
            value.append(highest[0])
            chosen.append(highest[1])
        found, j = [], len(spans.at) - 1
        while j > 0:
            k = chosen[j]
            if k >= 0:
                found.append((k, int(kind[k])))
            j = spans.first[k] if k >= 0 else j - 1
        return found[::-1]

    def spans(self, text: str, surely: float) -> Iterator[tuple[int, int, int]]:
        """``(start, kind, end)`` of the chosen spans with a probability of at least ``surely``."""
        for start, end in regions(text):
            spans = Candidates(text[start:end])
            if spans.first and (found := self.best(spans)):
                odds = self.odds(spans)
                for k, kind in found:
                    if odds[k, kind] >= surely:
                        yield start + spans.at[spans.first[k]], kind, start + spans.at[spans.last[k]]


def _add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + np.log1p(np.exp(low - high)) if high - low < 36 else high


def fit(examples: list[str], rounds: int = 40, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """A field whose likelihood of the patterns' finds in the example regions is high."""
    known = [(c, patterns(e)) for e in examples if (c := Candidates(e)).first]
    field, squares = Field(np.zeros((FEATURES, len(KINDS)))), np.full((FEATURES, len(KINDS)), 1e-6)
    field.weights[zlib.crc32(b"") % FEATURES] = -4.0
    gold = []
    for spans, found in known:
        place = {(spans.at[i], spans.at[j]): k for k, (i, j) in enumerate(zip(spans.first, spans.last))}
        truth, taken = np.zeros((len(spans.first), len(KINDS))), 0
        for start, kind, end in found:
            if start >= taken and (start, end) in place:
                truth[place[start, end], kind], taken = 1, end
        gold.append(truth)
    for _ in range(rounds if known else 0):
        slope = -decay * field.weights
        for (spans, _), truth in zip(known, gold):
            miss = (truth - field.odds(spans)) / len(known)
            for column in spans.features.T:
                np.add.at(slope, column, miss)
        squares += slope**2
        field.weights += rate * slope / np.sqrt(squares)
    return field


def train(docs: DataFrame, sample_docs: int = 4000, examples: int = 400) -> Field:
    """Fit the field on regions from ``docs(doc_id, text)``.

    At most ``examples`` regions of up to 200 characters, from about
    ``sample_docs`` documents drawn by a hash of the id, reach the driver.
    """
    part = min(1.0, sample_docs / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20)).where(F.col("text").isNotNull())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [t[a:b] for t in batch["text"] for a, b in regions(t) if b - a <= 200]
            if found:
                yield pd.DataFrame({"region": found})

    found = drawn.select("text").mapInPandas(run, "region string").distinct()
    return fit([row.region for row in found.orderBy(F.xxhash64("region"), "region").limit(examples).collect()])


def find(text: str, field: Field, surely: float = 0.95) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, by)`` of all personal data: the patterns' finds, and the field's beside them."""
    found = patterns(text)
    added = [
        (start, kind, end)
        for start, kind, end in field.spans(text, surely)
        if not any(start < e and s < end for s, _, e in found)
    ]
    return sorted([(*span, "pattern") for span in found] + [(*span, "model") for span in added])


def personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    Spans are in code points, end exclusive, by start and then by the order of
    KINDS. A null text is empty. Repeated rows and null ids each get a row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": s, "end": e, "by": by} for s, k, e, by in find(text or "", field)]
                for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, f"doc_id long, spans {SPANS}")


def redacted(text: str, field: Field) -> str:
    """The text with each entity replaced by its kind, such as ``<EMAIL>``."""
    parts, taken = [], 0
    for start, kind, end, _ in find(text, field):
        if start >= taken:
            parts += [text[taken:start], f"<{KINDS[kind].upper()}>"]
        taken = max(taken, end)
    return "".join([*parts, text[taken:]])


def redact(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all rows and other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = [t and redacted(t, field) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns[:place], pa.array(texts, batch.schema.field(place).type), *batch.columns[place + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
