"""The corpus pipeline: raw documents in, packed training windows out.

Each stage takes what the one before it kept. Stages are written and read
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import mixture, packing, personal, quality, simhash
from earshot.session import staged
from earshot.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that mostly does."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    return simhash.keep_first(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    hidden = personal.redact(docs, personal.train(docs))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture.mix(docs, mixture.plan_mixture(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token windows for training."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, from the documents table in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
