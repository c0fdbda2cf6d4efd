"""Queries over the play topic's messages: decoding, totals, rankings, audits.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Messages are decoded once per plan; totals at coarser levels
are derived from finer ones where a query needs several, so Spark reuses the
one shuffle of track totals instead of decoding the messages again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import decode, display
from earshot.operators import audits, calendar, ranking, reach, runs, snapshots, totals
from earshot.plans import serving
from earshot.schemas import ARTIST, END_TIME, MS, TOTAL, TRACK, USER
from earshot.session import run_dir, staged
from earshot.sources.store import VersionedStore
from earshot.sources.tables import read_messages

UTC = dt.timezone.utc
QUARANTINE = "rejected_messages"
# Polls and snapshots are counted in days from this broker time.
POLL_START = dt.datetime(2024, 7, 1, tzinfo=UTC)


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The play topic's messages as stored in the table folder."""
    return read_messages(spark, root)


def plays(spark: SparkSession, root: str, fields: list[str] = decode.PLAY) -> DataFrame:
    """Decoded plays: accepted messages with the play fields asked for."""
    return decode.plays(read_messages(spark, root), fields)


def decode_plays(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages as typed plays, one row per message, resent copies included."""
    return decode.decode_plays(read_messages(spark, root))


def rejected_messages(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Messages that are not accepted, with the first reason that applies.

    The rejects are published to the quarantine (a versioned store under
    ``state``, a new folder by default) and returned as written there.
    """
    store = VersionedStore(state or run_dir(spark, "rejected_messages"))
    store.publish(spark, {QUARANTINE: decode.rejected_messages(read_messages(spark, root))})
    return store.read(spark, QUARANTINE)


def parse_end_time(spark: SparkSession, root: str) -> DataFrame:
    """The endTime text of each accepted message and the event time read from it."""
    return decode.end_times(read_messages(spark, root))


def dedup_plays(spark: SparkSession, root: str) -> DataFrame:
    """Distinct five-field plays: the opt-in removal of resent copies."""
    return totals.distinct_plays(plays(spark, root))


def track_totals(spark: SparkSession, root: str, dedup: bool = False) -> DataFrame:
    """Time played per listener, title and artist; with ``dedup``, over distinct plays."""
    if dedup:
        return totals.track_totals(totals.distinct_plays(plays(spark, root)))
    return totals.track_totals(plays(spark, root, decode.PLAY_TIME))


def artist_totals(spark: SparkSession, root: str) -> DataFrame:
    """Time played per listener and artist."""
    return totals.artist_totals(plays(spark, root, [USER, ARTIST, MS]))


def listener_totals(spark: SparkSession, root: str) -> DataFrame:
    """Time played per listener."""
    return totals.listener_totals(plays(spark, root, [USER, MS]))


def all_levels(spark: SparkSession, root: str):
    """Track, artist and listener totals from one decode of the messages."""
    tracks = track_totals(spark, root)
    artists = totals.artist_totals_from_tracks(tracks)
    listeners = totals.listener_totals_from_artists(artists)
    return tracks, artists, listeners


def top_tracks(spark: SparkSession, root: str, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
    """Each listener's k most-played tracks, ranked."""
    return ranking.top_tracks(track_totals(spark, root), k)


def top_artists(spark: SparkSession, root: str, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
    """Each listener's k most-played artists, ranked."""
    return ranking.top_artists(artist_totals(spark, root), k)


def favourites(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's favourite track and favourite artist by time played."""
    tracks = track_totals(spark, root)
    return ranking.favourites(tracks, totals.artist_totals_from_tracks(tracks)).select(
        USER, "track_name", "track_artist", "track_ms", ARTIST, "artist_ms"
    )


def ranked_page(spark: SparkSession, root: str, pages: int = 3) -> DataFrame:
    """Entries of both ranked lists visible after ``pages`` 'show more' steps of five."""
    tracks = track_totals(spark, root)
    return ranking.ranked_page(tracks, totals.artist_totals_from_tracks(tracks), pages)


Stored = serving.JdbcTarget | VersionedStore


def _of_listener(
    spark: SparkSession, root: str, uid: str | None, stored: Stored | None, level: str
) -> DataFrame:
    """One listener's totals at ``level``: from stored totals if given, else from the plays.

    Without an id, the plays are counted along with the track totals, which are
    written once; the busiest listener and the answer both come from there.
    """
    *names, total = serving.LEVEL_COLUMNS[level]
    if stored is not None:
        ranking.check_listener_id(uid)
        return serving.read_totals(spark, stored, (level,))[0].where(F.col(USER) == F.lit(uid))
    if uid is not None:
        ranking.check_listener_id(uid)
        own = plays(spark, root, decode.PLAY_TIME).where(F.col(USER) == F.lit(uid))
        return own.groupBy(*names).agg(F.sum(MS).alias(total))
    counted = plays(spark, root, decode.PLAY_TIME).groupBy(USER, TRACK, ARTIST).agg(
        F.sum(MS).alias(TOTAL), F.count(F.lit(1)).alias("plays")
    )
    counted = staged(counted, "counted-totals")
    counts = counted.groupBy(USER).agg(F.sum("plays").alias("plays"))
    busiest = counts.orderBy(F.col("plays").desc(), F.col(USER)).limit(1)
    return counted.join(busiest.select(USER), USER, "left_semi").groupBy(*names).agg(F.sum(TOTAL).alias(total))


def user_tracks(
    spark: SparkSession, root: str, uid: str | None = None, stored: Stored | None = None
) -> DataFrame:
    """All track totals of one listener (default: the one with the most plays)."""
    return _of_listener(spark, root, uid, stored, serving.TRACKS)


def user_artists(
    spark: SparkSession, root: str, uid: str | None = None, stored: Stored | None = None
) -> DataFrame:
    """All artist totals of one listener (default: the one with the most plays)."""
    return _of_listener(spark, root, uid, stored, serving.ARTISTS)


def user_total(
    spark: SparkSession, root: str, uid: str | None = None, stored: Stored | None = None
) -> DataFrame:
    """One listener's total listening time, zero or one row."""
    return _of_listener(spark, root, uid, stored, serving.LISTENERS)


def daily_listening(spark: SparkSession, root: str) -> DataFrame:
    """Time played per listener and calendar day."""
    return calendar.daily_listening(plays(spark, root))


def yearly_recap_job(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's year in review: time, favourites and newly found artists."""
    return calendar.yearly_recap(plays(spark, root))


def forgotten_favourites(
    spark: SparkSession,
    root: str,
    quiet_days: int = calendar.QUIET_DAYS,
    k: int = ranking.DEFAULT_TOP_K,
) -> DataFrame:
    """Each listener's most-played tracks among those not played for half a year."""
    tracks = staged(calendar.last_plays(plays(spark, root)), "last-plays")
    return calendar.forgotten_favourites(tracks, quiet_days, k)


def rolling_listening(spark: SparkSession, root: str, days: int = calendar.ROLLING_DAYS) -> DataFrame:
    """Each listener's time over the last 28 days, for every day they listened."""
    return calendar.rolling_listening(daily_listening(spark, root), days)


def listening_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's time by hour of the day, per month, and how it changed."""
    return calendar.listening_hours(plays(spark, root))


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's listening sessions, with gaps of at most 30 minutes between plays."""
    return runs.sessions(plays(spark, root))


def artist_reach(spark: SparkSession, root: str, state: str | None = None, measure: bool = True) -> DataFrame:
    """Listeners per artist and month, answered from stored daily sketches.

    The sketches are added to the store under ``state``, a new folder by
    default. With ``measure``, the estimates are also compared with exact
    counts, and the table ``reach_errors`` is published beside the sketches.
    """
    state = state or run_dir(spark, "artist_reach")
    store = VersionedStore(f"{state}/sketches")
    listened = plays(spark, root, [USER, END_TIME, ARTIST])
    store.add_part(spark, "daily_listeners", reach.daily_listeners(listened), "all messages", reach.merge_days)
    found = reach.monthly_reach(store.read(spark, "daily_listeners"))
    if measure:
        VersionedStore(f"{state}/audit").publish(spark, {"reach_errors": reach.reach_errors(listened, found)})
    return found


def overflow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals at any level that would overflow a 32-bit integer column."""
    return audits.overflow_totals(*all_levels(spark, root))


def shared_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles a listener played under several artists, which a title-only key would merge."""
    return audits.shared_titles(plays(spark, root, decode.PLAY_TIME))


def rank_ties(spark: SparkSession, root: str) -> DataFrame:
    """Groups of one listener's track totals that share a total."""
    return audits.rank_ties(track_totals(spark, root))


def resend_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per listener, how much resent messages inflate plays and listening time."""
    return audits.resend_audit(plays(spark, root))


def rounded_hours(spark: SparkSession, root: str) -> DataFrame:
    """Artist totals in whole hours, halves up, with the singular or plural unit."""
    hours = display.rounded_hours(F.col(TOTAL))
    return artist_totals(spark, root).select(
        USER, ARTIST, TOTAL, hours.alias("hours"), display.hours_unit(hours).alias("hours_unit")
    )


def hours_and_days(listener_totals_df: DataFrame) -> DataFrame:
    """Listener totals with hours and days to two decimals, halves up."""
    return listener_totals_df.select(
        USER,
        TOTAL,
        display.total_hours(F.col(TOTAL)).alias("hours"),
        display.total_days(F.col(TOTAL)).alias("days"),
    )


def total_hours_days(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's total listening time in hours and in days."""
    return hours_and_days(listener_totals(spark, root))


def snapshot_compare(
    spark: SparkSession, root: str, day_a: int = 15, day_b: int = 16
) -> DataFrame:
    """Per listener, whether track totals at two arrival cut-offs are equal."""
    return snapshots.snapshot_compare(
        plays_with_arrival(spark, root),
        POLL_START + dt.timedelta(days=day_a),
        POLL_START + dt.timedelta(days=day_b),
    )


def settled_snapshots(spark: SparkSession, root: str, polls: int = 31) -> DataFrame:
    """Per listener, the first daily poll whose total equals the one six polls before."""
    return snapshots.settled_snapshots(plays_with_arrival(spark, root), POLL_START, polls)


def plays_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Decoded plays carrying their message's broker time, from one scan."""
    return decode.decoded_with(read_messages(spark, root), ["broker_time"])
