"""Serving tables: the three total tables, published together.

The totals are published to a versioned store: all three tables of a
publication are written under one version and committed last, so a reader
always sees three tables of the same batch. Artist totals are derived from
the written track totals and listener totals from the written artist totals,
so the messages are decoded once per publication.

A relational serving database can be fed too: ``write_jdbc`` replaces each
table's rows with ``truncate``, which keeps the table's definition and
primary key. Key columns cannot hold NULL, so there a NULL name is written as
``\\N``, and a name that begins with a backslash gets a second one in front.
Reading undoes both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import decode
from earshot.operators import audits, ranking, reports, skew, totals
from earshot.schemas import ARTIST, END_TIME, MS, MSG_ID, TOTAL, TRACK, USER
from earshot.session import run_dir
from earshot.sources.store import MOST_PARTS, Commit, VersionedStore, stage_path
from earshot.sources.tables import REPORT_REQUESTS, read_messages, read_table

TRACKS = "track_totals"
ARTISTS = "artist_totals"
LISTENERS = "listener_totals"
QUARANTINE = "rejected_messages"

LEVEL_COLUMNS = {
    TRACKS: [USER, TRACK, ARTIST, TOTAL],
    ARTISTS: [USER, ARTIST, TOTAL],
    LISTENERS: [USER, TOTAL],
}

_NAMES = (TRACK, ARTIST)
_NULL_NAME = "\\N"

UTC = dt.timezone.utc
# Messages before this broker time form the stored totals of the merge query.
MERGE_CUTOFF = dt.datetime(2024, 7, 16, tzinfo=UTC)


@dataclass(frozen=True)
class JdbcTarget:
    """A serving database reached over JDBC, with one table per total level."""

    url: str
    properties: tuple[tuple[str, str], ...] = ()
    table_names: tuple[tuple[str, str], ...] = (
        (TRACKS, TRACKS),
        (ARTISTS, ARTISTS),
        (LISTENERS, LISTENERS),
    )


def total_tables(tracks: DataFrame) -> dict:
    """The three levels to publish, the coarser derived from the written finer."""
    return {
        TRACKS: tracks,
        ARTISTS: lambda written: totals.artist_totals_from_tracks(written(TRACKS)),
        LISTENERS: lambda written: totals.listener_totals_from_artists(written(ARTISTS)),
    }


def _key_text(name: str) -> Column:
    """A name as a database's key column can hold it."""
    text = F.col(name)
    escaped = F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)
    return F.coalesce(escaped, F.lit(_NULL_NAME)).alias(name)


def _name_text(name: str) -> Column:
    """The name that ``_key_text`` wrote."""
    text = F.col(name)
    plain = F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text)
    return F.when(text != _NULL_NAME, plain).alias(name)


def write_jdbc(tables: dict[str, DataFrame], target: JdbcTarget) -> None:
    """Replace each table's rows; the tables (and their keys) must exist."""
    names = dict(target.table_names)
    props = dict(target.properties)
    for level, df in tables.items():
        columns = [_key_text(name) if name in _NAMES else name for name in df.columns]
        df.select(*columns).write.mode("overwrite").option("truncate", "true").jdbc(
            target.url, names[level], properties=props
        )


def read_totals(
    spark: SparkSession, stored: VersionedStore | JdbcTarget, levels: tuple[str, ...] = (TRACKS, ARTISTS, LISTENERS)
) -> list[DataFrame]:
    """The stored total tables at ``levels``, all of one publication.

    Filters on them reach the Parquet scan or the database. A database shows
    each table as it is when it is read, so publish there only between runs.
    """
    if isinstance(stored, JdbcTarget):
        names = dict(stored.table_names)
        # Databases differ in the case of column names; Spark resolves either.
        return [
            spark.read.jdbc(stored.url, names[level], properties=dict(stored.properties)).select(
                *[_name_text(name) if name in _NAMES else name for name in LEVEL_COLUMNS[level]]
            )
            for level in levels
        ]
    commit = stored.commit(spark)
    if commit is None:
        raise ValueError(f"{stored.root} holds no published totals")
    return [stored.read(spark, level, commit=commit) for level in levels]


def tally_messages(messages: DataFrame, dedup: bool = False) -> DataFrame:
    """One pass over the messages yielding both track totals and rejects.

    Accepted plays are summed per (listener, title, artist); each reject is a
    group of its own. All texts are grouping keys and only the sum is computed,
    so messages are combined by hash and never sorted. With ``dedup`` the
    repeated plays are removed first. Writing this tally once lets a job
    publish the totals and the quarantine without decoding the messages twice.
    """
    rejected = F.col("reason").isNotNull()
    names = [USER, TRACK, ARTIST]
    kept = [MSG_ID, "raw"]
    keyed = decode.classify_messages(messages).select(
        "reason",
        *[F.when(rejected, F.col(name)).alias(name) for name in kept],
        *[F.when(~rejected, F.col(name)).alias(name) for name in (*names, MS, *([END_TIME] if dedup else []))],
    )
    if dedup:
        keyed = keyed.distinct()
    return keyed.groupBy("reason", *kept, *names).agg(F.sum(MS).alias(TOTAL))


def batch_totals(
    spark: SparkSession,
    messages: DataFrame,
    store: VersionedStore,
    dedup: bool = False,
    stage_root: str | None = None,
) -> int:
    """Publish the three total tables and the quarantine from all messages."""
    stage = stage_path(stage_root or store.root, "tally")
    tally_messages(messages, dedup).write.parquet(stage)
    tally = spark.read.parquet(stage)
    tracks = tally.where(F.col("reason").isNull()).select(USER, TRACK, ARTIST, TOTAL)
    rejects = tally.where(F.col("reason").isNotNull()).select(MSG_ID, "reason", "raw")
    return store.publish(spark, {**total_tables(tracks), QUARANTINE: rejects})


def batch_totals_job(
    spark: SparkSession, root: str, dedup: bool = False, state: str | None = None
) -> DataFrame:
    """Recompute all serving tables from the whole message history."""
    store = VersionedStore(state or run_dir(spark, "batch_totals_job"))
    batch_totals(spark, read_messages(spark, root), store, dedup)
    return store.read(spark, LISTENERS)


def snapshot_sink(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    jdbc: JdbcTarget | None = None,
) -> DataFrame:
    """Replace the three serving tables with the current full results."""
    store = VersionedStore(state or run_dir(spark, "snapshot_sink"))
    tracks = totals.track_totals(decode.plays(read_messages(spark, root), decode.PLAY_TIME))
    store.publish(spark, total_tables(tracks))
    if jdbc is not None:
        write_jdbc({name: store.read(spark, name) for name in (TRACKS, ARTISTS, LISTENERS)}, jdbc)
    return store.read(spark, TRACKS)


def serving_scan(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stored listener totals of the requested listeners (exact id match)."""
    store = VersionedStore(state or run_dir(spark, "serving_scan"))
    if store.latest(spark) is None:
        tracks = totals.track_totals(decode.plays(read_messages(spark, root), decode.PLAY_TIME))
        store.publish(spark, total_tables(tracks))
    requested = read_table(spark, root, REPORT_REQUESTS).select(
        F.col("requested_uid").alias(USER)
    )
    return store.read(spark, LISTENERS).join(requested, USER, "left_semi")


def stored_report_job(
    spark: SparkSession, root: str, stored: VersionedStore | JdbcTarget | None = None
) -> DataFrame:
    """Reports for all requested listeners of the stored totals, without reading any message.

    Without ``stored``, the totals over all messages are published first.
    """
    if stored is None:
        stored = VersionedStore(run_dir(spark, "stored_report_job"))
        stored.publish(spark, total_tables(totals.track_totals(decode.plays(read_messages(spark, root), decode.PLAY_TIME))))
    tracks, artists, listeners = read_totals(spark, stored)
    requested = read_table(spark, root, REPORT_REQUESTS).select(F.col("requested_uid").alias(USER))
    requested = requested.where(F.col(USER) != "").distinct()
    return reports.listener_report(
        ranking.top_tracks(skew.salted_semi_join(tracks, requested, USER, [TRACK, ARTIST])),
        ranking.top_artists(skew.salted_semi_join(artists, requested, USER, [ARTIST])),
        listeners.join(requested, USER, "left_semi"),
    )


def read_levels(spark: SparkSession, store: VersionedStore, commit: Commit | None = None) -> DataFrame:
    """One complete publication's three tables as one, tagged by level; by default the newest."""
    commit = commit or store.commit(spark)
    return audits.tag_levels(
        *[store.read(spark, name, commit=commit) for name in (TRACKS, ARTISTS, LISTENERS)]
    )


def consistent_serving_publish(
    spark: SparkSession, root: str, state: str | None = None
) -> DataFrame:
    """Publish the three tables under one version and read them back together."""
    store = VersionedStore(state or run_dir(spark, "consistent_serving_publish"))
    tracks = totals.track_totals(decode.plays(read_messages(spark, root), decode.PLAY_TIME))
    store.publish(spark, total_tables(tracks))
    return read_levels(spark, store)


def latest_complete_snapshot(
    spark: SparkSession, root: str, state: str | None = None
) -> DataFrame:
    """The newest complete serving version, with its version number.

    Publishes the current totals first when the store is empty. A version
    whose tables were written but never committed is invisible here.
    """
    store = VersionedStore(state or run_dir(spark, "latest_complete_snapshot"))
    if store.latest(spark) is None:
        tracks = totals.track_totals(decode.plays(read_messages(spark, root), decode.PLAY_TIME))
        store.publish(spark, total_tables(tracks))
    commit = store.commit(spark)
    return read_levels(spark, store, commit).select(
        F.lit(commit.version).cast("long").alias("version"), "*"
    )


def merge_increment(
    spark: SparkSession,
    store: VersionedStore,
    increment: DataFrame,
    increment_id: str,
    most_parts: int = MOST_PARTS,
) -> bool:
    """Add an increment's track totals, one row per key, to the stored ones; False if already applied.

    The increment becomes one more part of the stored table, and
    ``merged_totals`` sums the parts when it reads them. So a merge writes the
    increment and nothing else, however large the table is. Once there are
    ``most_parts`` parts, the next merge sums them all into a single one.

    The increment id is recorded in the same commit marker as the new part, so
    an increment is either applied and recorded or not at all, and applying it
    again changes nothing.
    """
    names = LEVEL_COLUMNS[TRACKS]
    return store.add_part(spark, TRACKS, increment.select(*names), increment_id, _sum_parts, most_parts)


def _sum_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(USER, TRACK, ARTIST).agg(F.sum(TOTAL).alias(TOTAL))


def merged_totals(spark: SparkSession, store: VersionedStore) -> DataFrame | None:
    """The track totals that ``merge_increment`` keeps, one row per key; None before the first merge.

    A single part has one row per key already and is read without a shuffle.
    """
    commit = store.commit(spark)
    if commit is None:
        return None
    parts = store.read(spark, TRACKS, commit=commit)
    return parts if parts is None or len(commit.parts.get(TRACKS, [])) == 1 else _sum_parts(parts)


def incremental_totals_merge(
    spark: SparkSession,
    root: str,
    cutoff: dt.datetime = MERGE_CUTOFF,
    state: str | None = None,
) -> DataFrame:
    """Stored totals before ``cutoff``, plus the increment from ``cutoff`` on.

    Messages without a broker time belong to the increment.
    The increment is applied twice to show that the second application is a
    no-op; the merged table equals the track totals over all messages.
    """
    store = VersionedStore(state or run_dir(spark, "incremental_totals_merge"))
    messages = read_messages(spark, root)
    before = F.col("broker_time") < F.lit(cutoff)
    base = totals.track_totals(decode.plays(messages.where(before), decode.PLAY_TIME))
    merge_increment(spark, store, base, f"broker_time<{cutoff.isoformat()}")
    rest = ~F.coalesce(before, F.lit(False))
    increment = totals.track_totals(decode.plays(messages.where(rest), decode.PLAY_TIME))
    increment_id = f"broker_time>={cutoff.isoformat()}"
    merge_increment(spark, store, increment, increment_id)
    merge_increment(spark, store, increment, increment_id)
    return merged_totals(spark, store)
