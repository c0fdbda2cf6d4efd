"""The corpus queries: each applies one operator to its table and returns a compact result per row.

Every function takes the session and the folder that holds the tables. Those
that need a tokenizer read its definition from the folder that the environment
variable TOKENIZER_DIR names, unless told otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import language, mixture, packing, personal, quality, repeats, secrets, simhash, tokens, urls, vectors
from earshot.session import run_dir
from earshot.sources.tables import read_table


def _tokenizer(file: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def _joined(spans: Column) -> Column:
    named = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
    return F.array_join(named, ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned once per distinct text under a new ledger."""
    docs = read_table(spark, root, "documents")
    found = secrets.scan_versions(docs, run_dir(spark, "secret-ledger"), ["doc_id"])
    kinds = ["assign", "access", "hex"]
    known = F.filter("findings", lambda s: s.kind.isin(kinds))
    return found.select(
        "doc_id",
        *[_count(F.col("findings"), kind) for kind in kinds],
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out)
    languages = language.learn(docs.where(~F.col("held_out")))
    return language.identify(docs, languages, "doc_id", "held_out")


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding, by cosine within equal labels."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, root, "documents")
    found = personal.personal_data(docs, personal.train(docs))
    known = F.filter("spans", lambda s: s.by == "pattern")
    return found.select(
        "doc_id",
        *[_count(known, kind) for kind in personal.KINDS],
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge(read_table(spark, root, "documents"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "host_rate")


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training windows."""
    pieces = packing.pack(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its passages of 400 bytes or more that occur elsewhere too."""
    rests = repeats.remove_repeats(read_table(spark, root, "documents"))
    return rests.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = tokens.count_tokens(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    docs = read_table(spark, root, "documents")
    return mixture.taken(docs, mixture.plan_mixture(docs))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    return urls.filter_urls(read_table(spark, root, "pages"))
