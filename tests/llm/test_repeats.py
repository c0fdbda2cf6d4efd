"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from earshot.llm import repeats

LEAST, SEED = 20, 8


def plain(texts: dict[int, str | None], least: int) -> dict[int, tuple[int, int, int, bytes]]:
    """Bytes, removed bytes, runs and rest of every text, by counting every window."""
    raw = {key: (text or "").encode() for key, text in texts.items()}
    windows = Counter(text[i : i + least] for text in raw.values() for i in range(len(text) - least + 1))
    result = {}
    for key, text in raw.items():
        gone = [False] * len(text)
        for i in range(len(text) - least + 1):
            if windows[text[i : i + least]] > 1:
                gone[i : i + least] = [True] * least
        runs = sum(now and not before for before, now in zip([False, *gone], gone))
        result[key] = (len(text), sum(gone), runs, bytes(b for b, out in zip(text, gone) if not out))
    return result


def invented_texts() -> dict[int, str | None]:
    """Random texts that share passages, lines and whole copies, with odd ones among them."""
    draw = random.Random(7)

    def letters(n: int) -> str:
        return "".join(draw.choice("abcdé \n") for _ in range(n))

    passage, line = letters(70), letters(15)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "x", 3: "ab" * 60, 4: "a" * 90, 5: letters(30) * 3}
    for key in range(6, 60):
        a, b = sorted(draw.sample(range(len(passage)), 2))
        texts[key] = letters(draw.randrange(60)) + passage[a:b] + letters(draw.randrange(9)) + line + letters(9)
    texts |= {60: texts[59], 61: texts[59], 62: passage, 63: passage + passage}
    return texts


@pytest.mark.parametrize("most", [1000, 3, 1])
def test_removes_every_repeated_window(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "SLICE", 50)
    texts = invented_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeats.remove_repeats(docs, LEAST, SEED, most).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == plain(texts, LEAST)


def test_maximal_repeats_have_all_occurrences():
    found = {length: sorted(places) for length, places in repeats.maximal_repeats([b"xabcdy", b"zabcd", b"abc"], 3)}
    assert found == {4: [(0, 1), (1, 1)], 3: [(0, 1), (1, 1), (2, 0)]}


def test_odd_rows(spark):
    """Documents without an id, with a repeated id, or with columns named like our own."""
    passage = "the same long passage again"
    rows = [(None, passage, 1), (1, passage, 2), (1, "alone", 3), (1, "alone", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").withColumnRenamed("start", "seed")
    found = repeats.remove_repeats(docs, LEAST, SEED).collect()
    assert sorted((r.doc_id or 0, r.n_removed, bytes(r.kept)) for r in found) == [
        (0, 27, b""), (1, 0, b"alone"), (1, 0, b"alone"), (1, 27, b"")
    ]
    assert repeats.remove_repeats(docs.limit(0), LEAST, SEED).count() == 0
