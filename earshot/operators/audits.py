"""Data-quality audits over plays and totals.

These find the cases where the naive reading of the data goes wrong: totals
that overflow a 32-bit column, titles that a title-only key would merge, ties
whose order only the tie-break decides, and the inflation caused by resends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import decode
from earshot.schemas import ARTIST, END_TIME, MAX_INT32, MS, TOTAL, TRACK, USER

LEVEL = "level"


def tag_levels(
    tracks: DataFrame, artists: DataFrame, listeners: DataFrame
) -> DataFrame:
    """The three total tables as one, tagged 'track', 'artist' or 'listener'."""
    no_name = F.lit(None).cast("string")
    return (
        tracks.select(F.lit("track").alias(LEVEL), USER, TRACK, ARTIST, TOTAL)
        .unionByName(
            artists.select(
                F.lit("artist").alias(LEVEL), USER, no_name.alias(TRACK), ARTIST, TOTAL
            )
        )
        .unionByName(
            listeners.select(
                F.lit("listener").alias(LEVEL),
                USER,
                no_name.alias(TRACK),
                no_name.alias(ARTIST),
                TOTAL,
            )
        )
    )


def overflow_totals(
    tracks: DataFrame, artists: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Totals above 2147483647 at any level; NULL totals never qualify."""
    return tag_levels(tracks, artists, listeners).where(F.col(TOTAL) > MAX_INT32)


def shared_titles(plays: DataFrame) -> DataFrame:
    """Titles one listener played under two or more distinct artists.

    The first ``groupBy`` removes repeats of (listener, title, artist) with
    map-side combining, so the count per title touches each pair once.
    """
    return (
        plays.where(F.col(TRACK).isNotNull() & F.col(ARTIST).isNotNull())
        .select(USER, TRACK, ARTIST)
        .distinct()
        .groupBy(USER, TRACK)
        .agg(F.count(F.lit(1)).alias("artists"))
        .where(F.col("artists") >= 2)
    )


def rank_ties(tracks: DataFrame) -> DataFrame:
    """Groups of one listener's track totals sharing one non-NULL total."""
    return (
        tracks.where(F.col(TOTAL).isNotNull())
        .groupBy(USER, TOTAL)
        .agg(F.count(F.lit(1)).alias("tracks"))
        .where(F.col("tracks") >= 2)
    )


def resend_audit(plays: DataFrame) -> DataFrame:
    """Per listener: plays, distinct plays, repeats and both totals.

    One pass: count copies per distinct five-field play, then roll up per
    listener. ``ms * copies`` restores the all-plays total; its sum keeps the
    NULL rule because a NULL duration contributes NULL, which sum ignores.
    """
    copies = plays.groupBy(USER, END_TIME, ARTIST, TRACK, MS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        copies.groupBy(USER)
        .agg(
            F.sum("copies").alias("plays"),
            F.count(F.lit(1)).alias("distinct_plays"),
            F.sum(F.col(MS) * F.col("copies")).alias(TOTAL),
            F.sum(MS).alias("dedup_total_ms"),
        )
        .select(
            USER,
            F.col("plays").cast("long").alias("plays"),
            "distinct_plays",
            (F.col("plays") - F.col("distinct_plays")).cast("long").alias("repeated"),
            TOTAL,
            "dedup_total_ms",
        )
    )


def intake(messages: DataFrame) -> DataFrame:
    """Messages per minute of arrival: how many, how many accepted, and how many rejected for each reason."""
    judged = decode.classify_messages(messages, ["broker_time"])
    reasons = [decode.MALFORMED, decode.NO_LISTENER, decode.BAD_DURATION]
    return judged.groupBy(F.date_trunc("minute", "broker_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in reasons],
    )


def merge_intake(parts: DataFrame) -> DataFrame:
    """The counts of all messages that ``parts``, counts of some of them each, were made from."""
    return parts.groupBy("minute").agg(*[F.sum(name).alias(name) for name in parts.columns if name != "minute"])
