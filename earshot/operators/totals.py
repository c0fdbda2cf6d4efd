"""All-time listening totals at three levels: track, artist and listener.

Totals are sums of play time, not play counts. Grouping keys compare exactly
(case, spaces and Unicode form matter) and a NULL key forms its own group.
``sum`` ignores NULL durations and a group whose durations are all NULL sums
to NULL. Sums are 64-bit.

Each is one ``groupBy`` whose partial (map-side) aggregation absorbs heavy
listeners before the shuffle. The coarser levels can be derived from the finer
ones (sum of sums keeps the NULL rule), which lets a job decode the messages
once and derive all three from the much smaller track totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.schemas import ARTIST, END_TIME, MS, TOTAL, TRACK, USER


def track_totals(plays: DataFrame) -> DataFrame:
    """One row per (user_id, track_name, artist_name) with the summed play time."""
    return plays.groupBy(USER, TRACK, ARTIST).agg(F.sum(MS).alias(TOTAL))


def artist_totals(plays: DataFrame) -> DataFrame:
    """One row per (user_id, artist_name) with the summed play time."""
    return plays.groupBy(USER, ARTIST).agg(F.sum(MS).alias(TOTAL))


def listener_totals(plays: DataFrame) -> DataFrame:
    """One row per user_id with the summed play time."""
    return plays.groupBy(USER).agg(F.sum(MS).alias(TOTAL))


def artist_totals_from_tracks(tracks: DataFrame) -> DataFrame:
    """Artist totals as sums of track totals (same NULL rule as from plays)."""
    return tracks.groupBy(USER, ARTIST).agg(F.sum(TOTAL).alias(TOTAL))


def listener_totals_from_artists(artists: DataFrame) -> DataFrame:
    """Listener totals as sums of artist totals (same NULL rule as from plays)."""
    return artists.groupBy(USER).agg(F.sum(TOTAL).alias(TOTAL))


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Opt-in removal of resent copies: one row per distinct five-field play.

    NULLs compare equal. Two truly separate but identical plays also merge.
    """
    return plays.select(USER, END_TIME, ARTIST, TRACK, MS).dropDuplicates()
