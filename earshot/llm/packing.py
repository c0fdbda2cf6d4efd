"""Pack documents into training windows of equal size by multiway differencing.

Each document is tokenised once. Whole windows are cut from it; what is left is
cut into pieces that a window can hold several of. A group of pieces is then
split into windows by the Karmarkar-Karp method: every piece starts as a partial
partition of its own, and the two partial partitions with the largest
imbalances are merged again and again, the fullest windows of one with the
emptiest of the other. If the fullest window overflows, one more is opened.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.tokens import load_tokenizer, read_definition

END = 1
PIECE = 320
GROUP_WINDOWS = 64
SPARE = 6  # tokens left free per window for the imbalance that remains
KNOWN_WORDS = 1 << 20
# Marks that often close a word, and a run of them between an ASCII letter and white space.
MARKS = ".,!?#$%&*"
CLOSING = rb"([.,!?#$%&*](?<=[A-Za-z].)[.,!?#$%&*]*)(?=\s|\Z)"
PACKED = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece after multiway differencing into ``windows`` windows."""
    pieces = len(sizes)
    parent = np.arange(pieces)
    heap = []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        sums, first = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], first[0] = sizes[piece], piece
        heap.append((-int(sizes[piece]) if windows > 1 else 0, piece, sums, first))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, first = heapq.heappop(heap)
        _, _, other, its_first = heap[0]
        other, its_first = other[::-1], its_first[::-1]
        both = (first >= 0) & (its_first >= 0)
        parent[its_first[both]] = first[both]
        first = np.where(first >= 0, first, its_first)
        sums = sums + other
        rank = np.argsort(-sums, kind="stable")
        sums, first = sums[rank], first[rank]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), order, sums, first))
    while not np.array_equal(parent, parent[parent]):
        parent = parent[parent]
    window = np.full(pieces, -1)
    if heap:
        first = heap[0][3]
        window[first[first >= 0]] = np.flatnonzero(first >= 0)
    return window[parent]


def even_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, in as few near-equal windows as hold at most ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, sizes, windows).max(initial=0) <= capacity:
            return window
        windows += 1


class Encoder:
    """Token ids of texts. Words between white space are encoded once and remembered, up to a bound.

    Most words are plain letters with at most one full stop or comma behind.
    They need no normalising or splitting beyond a look-up per letter, so they
    go straight to the tokenizer's model. Where the tokenizer sees no difference,
    capitals are made small and closing marks are cut off first, so that fewer
    different words are left.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = load_tokenizer(definition)
        self.letters = {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            normal = self.tokenizer.normalizer.normalize_str(letter)
            if len(normal) == 1 and normal.isalpha():
                parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
                self.letters[ord(letter)] = "".join(part for part, _ in parts)
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)([.,]?)").fullmatch
        self.marks = {mark: self._encode([mark])[0] for mark in (".", ",")} | {"": []}
        letters = "".join(map(chr, range(ord("a"), ord("z") + 1)))
        self.small_letters = letters.translate(self.letters) == letters and self.plain(letters) is not None
        self.same_case = self._encode([letters]) == self._encode([letters.upper()])
        joined, apart = ([f"a{gap}{mark}{MARKS}" for mark in MARKS] for gap in ("", " "))
        self.cut_marks = re.compile(CLOSING).sub if self._encode(joined) == self._encode(apart) else None
        self.forget()

    def forget(self) -> None:
        self.code: defaultdict[bytes, int] = defaultdict()
        self.code.default_factory = self.code.__len__
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        encoded, others, model = [], [], self.tokenizer.model
        for place, word in enumerate(words):
            if self.small_letters and word.isascii() and word.isalpha() and word.islower():
                encoded.append([t.id for t in model.tokenize(word)])
            elif found := self.plain(word):
                letters, mark = found.groups()
                encoded.append([t.id for t in model.tokenize(letters.translate(self.letters))] + self.marks[mark])
            else:
                encoded.append([])
                others.append(place)
        for place, ids in zip(others, self._encode([words[place] for place in others])):
            encoded[place] = ids
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum()))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text, then the end token."""
        if len(self.code) > KNOWN_WORDS:
            self.forget()
        known, coded = len(self.code), []
        for text in texts:
            if self.same_case:
                text = text.lower()  # ASCII letters only
            if self.cut_marks:
                text = self.cut_marks(rb" \1", text)
            words = text.split()  # at ASCII white space
            coded.append(np.fromiter(map(self.code.__getitem__, words), np.int64, len(words)))
        self._learn([word.decode() for word in islice(self.code, known, None)])
        return [np.append(self._ids_of(codes), np.uint32(END)) for codes in coded]

    def _ids_of(self, codes: np.ndarray) -> np.ndarray:
        lengths = self.starts[codes + 1] - self.starts[codes]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[codes] - before, lengths) + np.arange(lengths.sum())]


class Packer:
    """Collects the pieces of one task and deals them into windows, group by group."""

    def __init__(self, capacity: int, task: int) -> None:
        self.capacity, self.sequence = capacity, task << 36
        self.pieces: list[tuple] = []
        self.full: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[pd.DataFrame]:
        """Take in a document; yields the rows of every group of pieces that it completes."""
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self.full.append((doc_id, start, ids[start : start + self.capacity], len(ids)))
        room = GROUP_WINDOWS * (self.capacity - SPARE)
        start = whole
        while start < len(ids):
            end = min(start + PIECE, len(ids), start + room - self.tokens)
            self.pieces.append((doc_id, start, ids[start:end], len(ids)))
            self.tokens += end - start
            start = end
            if self.tokens == room:
                yield self.flush()

    def whole_windows(self) -> pd.DataFrame:
        """The rows of the windows that single documents fill, since the last call."""
        full, self.full = self.full, []
        return self._rows(full, np.arange(len(full)))

    def flush(self) -> pd.DataFrame:
        """The rows of the pieces still held."""
        sizes = np.array([len(ids) for _, _, ids, _ in self.pieces], np.int64)
        window = even_windows(sizes, self.capacity)
        order = np.argsort(window, kind="stable")
        pieces, self.pieces, self.tokens = [self.pieces[k] for k in order], [], 0
        return self._rows(pieces, window[order])

    def _rows(self, pieces: list[tuple], window: np.ndarray) -> pd.DataFrame:
        """Rows of pieces that lie in order of their ``window``."""
        length = np.array([len(ids) for _, _, ids, _ in pieces], np.int64)
        ahead = np.cumsum(length) - length
        first = np.searchsorted(window, window)
        rows = pd.DataFrame(
            {
                "doc_id": pd.array([doc_id for doc_id, *_ in pieces], "Int64"),
                "start": [start for _, start, _, _ in pieces],
                "length": length,
                "ids": [ids.astype("<u4").tobytes() for _, _, ids, _ in pieces],
                "doc_tokens": [tokens for *_, tokens in pieces],
                "sequence_id": self.sequence + window,
                "offset": ahead - (ahead[first] if len(ahead) else 0),
            }
        )
        self.sequence += int(window[-1]) + 1 if len(window) else 0
        return rows


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """The pieces of all rows of ``docs(doc_id, text)`` and their places in sequences of ``capacity`` tokens.

    Each document is its text's token ids and an end token. A piece has the
    document's id, its ``start`` and ``length`` in tokens, its ``ids``
    (little-endian unsigned 32-bit), the document's token count, and its
    ``sequence_id`` and ``offset`` there. A null text is empty. Repeated rows
    are packed as often as they occur; null ids are kept. Each task packs what
    it reads, so no text or token is shuffled.
    """
    definition = read_definition(tokenizer_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = Encoder(definition), Packer(capacity, TaskContext.get().partitionId())
        for batch in batches:
            ids = [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
            texts = [text or b"" for text in batch["text"]]
            for start in range(0, len(texts), 500):
                rows = []
                for doc_id, encoded in zip(ids[start : start + 500], encoder.encode(texts[start : start + 500])):
                    rows += packer.add(doc_id, encoded)
                if packer.full:
                    rows.append(packer.whole_windows())
                if rows:
                    yield pd.concat(rows, ignore_index=True)
        if packer.pieces:
            yield packer.flush()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInPandas(run, PACKED)
