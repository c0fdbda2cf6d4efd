"""Erasure of listeners whose account no longer exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import decode
from earshot.plans.serving import total_tables
from earshot.schemas import ARTIST, MS, TOTAL, TRACK, USER
from earshot.session import run_dir, staged
from earshot.sources.store import VersionedStore
from earshot.sources.tables import (
    CACHED_REPORTS,
    HISTORY_FILES,
    LISTENER_PROFILES,
    PLAY_MESSAGES,
    REPORT_REQUESTS,
    read_messages,
    read_table,
    table_path,
)

_REQUESTED = "requested_uid"


def _owned(messages: DataFrame, keep: list[str]) -> DataFrame:
    """All messages with the listener they belong to, also those rejected for their duration only."""
    named = F.col("reason").isNull() | (F.col("reason") == decode.BAD_DURATION)
    return decode.classify_messages(messages, keep).withColumn("owner", F.when(named, F.col(USER)))


def closed_accounts_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per listener without a profile, what the tables held of them; the tables are written anew without it.

    The remaining messages, exports, reports and requests lie as tables under
    ``<state>/tables``, their totals in the store ``<state>/serving``. Messages
    that nobody can be found for stay.
    """
    state = state or run_dir(spark, "closed_accounts_job")
    messages = read_messages(spark, root)
    accepted = F.col("reason").isNull()
    tally = _owned(messages, []).groupBy("owner", TRACK, ARTIST, accepted.alias("accepted"))
    tally = staged(tally.agg(F.sum(MS).alias(TOTAL), F.count(F.lit(1)).alias("messages")), "owned-totals")
    files, reports, requests = (read_table(spark, root, name) for name in (HISTORY_FILES, CACHED_REPORTS, REPORT_REQUESTS))

    counts = [
        tally.groupBy(F.col("owner").alias(USER)).agg(F.sum("messages").alias("messages")),
        files.groupBy(USER).agg(F.count(F.lit(1)).alias("files")),
        reports.select(USER, "request_id").distinct().groupBy(USER).agg(F.count(F.lit(1)).alias("reports")),
    ]
    names = ["messages", "files", "reports"]
    found = counts[0]
    for other in counts[1:]:
        found = found.unionByName(other, allowMissingColumns=True)
    found = found.where(F.col(USER) != "").groupBy(USER).agg(*[F.sum(name).alias(name) for name in names])
    closed = found.join(read_table(spark, root, LISTENER_PROFILES), USER, "left_anti")
    asked = requests.groupBy(F.col(_REQUESTED).alias(USER)).agg(F.count(F.lit(1)).alias("requests"))
    names.append("requests")
    closed = closed.join(asked, USER, "left").select(USER, *[F.coalesce(name, F.lit(0)).alias(name) for name in names])
    closed = staged(closed, "closed-accounts")

    def without(table: DataFrame, column: str) -> DataFrame:
        return table.join(closed.select(F.col(USER).alias(column)), column, "left_anti")

    columns = messages.columns
    others = [name for name in columns if name != "msg_id"]
    left = {
        PLAY_MESSAGES: without(_owned(messages, others), "owner").select(*columns),
        HISTORY_FILES: without(files, USER).select(*files.columns),
        CACHED_REPORTS: without(reports, USER).select(*reports.columns),
        REPORT_REQUESTS: without(requests, _REQUESTED).select(*requests.columns),
    }
    for name, table in left.items():
        table.write.parquet(table_path(f"{state}/tables", name))
    tracks = without(tally.where("accepted"), "owner").select(F.col("owner").alias(USER), TRACK, ARTIST, TOTAL)
    VersionedStore(f"{state}/serving").publish(spark, total_tables(tracks))
    return closed
