"""Token counts: every distinct pre-token is tokenised once and joined to the documents that hold it.

A tokenizer first splits a text into pre-tokens and encodes each on its own, so
a document's token count is the sum over its pre-tokens. Texts repeat their
pre-tokens, so most of the work is saved, and no token ids are kept. Each task
keeps the counts of the pre-tokens it has met and joins them to its own
documents. One dictionary for the whole corpus would save a few more encodings
but would have to shuffle more than the texts themselves.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode's white space, which byte-level tokenizers split at. An encoded piece
# is a run of other characters with at most one space before it, or white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
KNOWN_PIECES = 1 << 20
ROWS_AT_ONCE = 500
PIECE = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"


def load_tokenizer(definition: str):
    """The tokenizer of a ``tokenizers`` JSON definition, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceCounts:
    """Token counts of texts, by pre-tokens that are encoded once and remembered, up to a bound."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = load_tokenizer(definition)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        special = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self.special = re.compile(f"({special})") if added else None
        self.find = re.compile(PIECE).findall
        self.forget()

    def forget(self) -> None:
        self.code: defaultdict[str, int] = defaultdict()
        self.code.default_factory = self.code.__len__
        self.tokens = np.zeros(0, np.int64)

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens; a special token's string is one of its own."""
        if self.special is None or not self.special.search(text):
            return self.find(text)
        parts = self.special.split(text)  # every second part is a special string
        return [piece for k, part in enumerate(parts) for piece in ([part] if k % 2 else self.find(part))]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.code) > KNOWN_PIECES:
            self.forget()
        known, coded = len(self.code), []
        for text in texts:
            pieces = self.pieces(text)
            coded.append(np.fromiter(map(self.code.__getitem__, pieces), np.int64, len(pieces)))
        new = self.tokenizer.encode_batch_fast(list(islice(self.code, known, None)), add_special_tokens=False)
        self.tokens = np.append(self.tokens, np.fromiter(map(len, new), np.int64, len(new)))
        return [int(self.tokens[codes].sum()) for codes in coded]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    ``tokenizer_file`` is the JSON definition of a byte-level tokenizer. No
    begin or end tokens are added; strings of special tokens inside a text
    count as the tokenizer handles them. A null text is empty. Repeated rows
    and null ids each get a row.
    """
    definition = read_definition(tokenizer_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = PieceCounts(definition)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start : start + ROWS_AT_ONCE]
                yield rows[["doc_id", "n_bytes"]].assign(n_tokens=counts.count(rows["text"].tolist()))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return texts.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")
