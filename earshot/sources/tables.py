"""Batch readers for the tables earshot works on.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.schemas import MESSAGE_SCHEMA

PLAY_MESSAGES = "play_messages"
HISTORY_FILES = "history_files"
ARTIST_CATALOG = "artist_catalog"
TRACK_CATALOG = "track_catalog"
LISTENER_PROFILES = "listener_profiles"
REPORT_REQUESTS = "report_requests"
CACHED_REPORTS = "cached_reports"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder, read lazily so Catalyst can prune and push filters."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that lands in so few partitions that most of the cluster's cores would idle.

    A file stored as a single row group cannot be split, so it is scanned by
    one task; everything downstream of it (JSON decoding above all) would run
    on one core. A round-robin repartition spreads it. That pays only if at
    least four times as many cores get to work. An input with more partitions
    is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The play topic's messages, read with the fixed message schema."""
    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(root, PLAY_MESSAGES)))
