"""Ingest of uploaded listener exports into the play topic.

The ingest job reads every export file with a fixed play schema, quarantines
files that cannot be ingested, stamps each play with its owner, encodes it as
one JSON message and publishes the messages. Files already in the topic are
skipped, so re-running after a stop publishes nothing twice; two different
files with the same content are both published.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import decode
from earshot.operators import uploads
from earshot.schemas import USER
from earshot.session import run_dir, staged
from earshot.sources import exports, topic
from earshot.sources.store import VersionedStore
from earshot.sources.tables import HISTORY_FILES, read_messages, read_table

_MESSAGE_COLUMNS = ["file_id", "pos", USER, "value"]


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HISTORY_FILES)


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Plays of every readable export file, one row per array element, with the owner."""
    return exports.history_plays(_files(spark, root))


def export_rejects(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Export files that cannot be ingested, with the reason.

    The rejects are published to the quarantine (a versioned store under
    ``state``, a new folder by default) and returned as written there.
    """
    store = VersionedStore(state or run_dir(spark, "export_rejects"))
    store.publish(spark, {"export_rejects": exports.export_rejects(_files(spark, root))})
    return store.read(spark, "export_rejects")


def stamp_user(spark: SparkSession, root: str) -> DataFrame:
    """Each record of an owned export file with UID set to the file's owner."""
    return exports.stamp_user(_files(spark, root))


def encode_plays(spark: SparkSession, root: str) -> DataFrame:
    """Each stamped export record as one JSON play message under the wire names."""
    return exports.encode_plays(_files(spark, root)).select("file_id", "pos", "value")


def _as_messages(encoded: DataFrame) -> DataFrame:
    return encoded.select("file_id", "pos", USER, F.col("value").cast("binary").alias("value"))


def _read_folder(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def publish_plays(
    spark: SparkSession, root: str, target: str | topic.KafkaTopic | None = None
) -> DataFrame:
    """Publish every stamped play once; returns the messages written.

    ``target`` is a Kafka topic or a message folder; by default a new folder
    for this run. Write errors propagate and fail the run.
    """
    folder = target or f"{run_dir(spark, 'publish_plays')}/topic"
    messages = _as_messages(exports.encode_plays(_files(spark, root)))
    if isinstance(folder, topic.KafkaTopic):
        topic.publish(messages, folder)
        return messages
    topic.publish(messages, folder)
    return spark.read.parquet(folder).select(*_MESSAGE_COLUMNS)


def history_ingest_job(
    spark: SparkSession, root: str, state: str | None = None, kafka: topic.KafkaTopic | None = None
) -> DataFrame:
    """Quarantine unusable files and publish the plays of files not yet published.

    ``state`` holds the quarantine and a folder of the published messages. The
    folder stands in for the topic, unless ``kafka`` names a real one: then the
    messages go there first, and the folder records what was sent. A run that
    stops between the two sends its files again. Returns every message
    published so far.
    """
    state = state or run_dir(spark, "history_ingest_job")
    files = _files(spark, root)
    VersionedStore(f"{state}/quarantine").publish(
        spark, {"export_rejects": exports.export_rejects(files)}
    )
    folder = f"{state}/topic"
    published = _read_folder(spark, folder)
    pending = files
    if published is not None:
        pending = files.join(published.select("file_id").distinct(), "file_id", "left_anti")
    messages = _as_messages(exports.encode_plays(pending))
    if kafka is not None:
        topic.publish(messages, kafka)
    topic.publish(messages, folder)
    return spark.read.parquet(folder).select(*_MESSAGE_COLUMNS)


def overlapping_exports(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a listener's export files whose periods overlap."""
    periods = uploads.export_periods(history_scan(spark, root))
    return uploads.overlapping_periods(staged(periods, "export-periods"))


def topic_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Plays that the exports should have sent more or less often than the topic holds them."""
    sent = _as_messages(exports.encode_plays(_files(spark, root))).withColumnRenamed("file_id", "msg_id")
    return uploads.reconcile(decode.plays(sent), decode.plays(read_messages(spark, root)))
