"""Per-listener rankings: top-k lists, favourites, visible pages, lookups.

Order within a listener: total descending with NULL last, then the names
ascending by code point (Spark compares strings by UTF-8 bytes, which is code
point order) with NULL last. Ranks are 1, 2, 3... with no shared ranks.

``row_number() <= k`` over a window partitioned by listener is planned by
Catalyst as a ``WindowGroupLimit`` both before and after the shuffle, so each
map task forwards at most k rows per listener: a listener with millions of
tracks costs k rows per partition in the shuffle, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.schemas import ARTIST, RANK, TOTAL, TRACK, USER

DEFAULT_TOP_K = 20
PAGE_SIZE = 5


def track_order() -> list[Column]:
    """Ranking order of track totals: total descending, then title and artist, NULL last."""
    return [
        F.col(TOTAL).desc_nulls_last(),
        F.col(TRACK).asc_nulls_last(),
        F.col(ARTIST).asc_nulls_last(),
    ]


def artist_order() -> list[Column]:
    """Ranking order of artist totals: total descending, then artist name, NULL last."""
    return [F.col(TOTAL).desc_nulls_last(), F.col(ARTIST).asc_nulls_last()]


def rank_within_listener(
    df: DataFrame, order: list[Column], k: int | None
) -> DataFrame:
    """Number each listener's rows by ``order``; keep ranks <= k (all if None)."""
    ranked = df.withColumn(
        RANK, F.row_number().over(Window.partitionBy(USER).orderBy(*order)).cast("long")
    )
    if k is not None:
        ranked = ranked.where(F.col(RANK) <= k)
    return ranked


def top_tracks(track_totals: DataFrame, k: int | None = DEFAULT_TOP_K) -> DataFrame:
    """Each listener's k most-played tracks by total time, ranked."""
    return rank_within_listener(track_totals, track_order(), k).select(
        USER, RANK, TRACK, ARTIST, TOTAL
    )


def top_artists(artist_totals: DataFrame, k: int | None = DEFAULT_TOP_K) -> DataFrame:
    """Each listener's k most-played artists by total time, ranked."""
    return rank_within_listener(artist_totals, artist_order(), k).select(
        USER, RANK, ARTIST, TOTAL
    )


def favourites(track_totals: DataFrame, artist_totals: DataFrame) -> DataFrame:
    """Each listener's favourite track and favourite artist (rank 1 of each)."""
    track = top_tracks(track_totals, 1).select(
        USER,
        F.col(TRACK),
        F.col(ARTIST).alias("track_artist"),
        F.col(TOTAL).alias("track_ms"),
    )
    artist = top_artists(artist_totals, 1).select(
        USER, F.col(ARTIST), F.col(TOTAL).alias("artist_ms")
    )
    return track.join(artist, USER, "full")


def ranked_page(
    track_totals: DataFrame, artist_totals: DataFrame, pages: int = 3
) -> DataFrame:
    """Entries visible after ``pages`` 'show more' steps of five, for both lists."""
    shown = PAGE_SIZE * pages
    tracks = top_tracks(track_totals, shown).select(
        USER,
        F.lit("track").alias("list"),
        RANK,
        F.col(TRACK).alias("name"),
        F.col(ARTIST),
        TOTAL,
    )
    artists = top_artists(artist_totals, shown).select(
        USER,
        F.lit("artist").alias("list"),
        RANK,
        F.col(ARTIST).alias("name"),
        F.lit(None).cast("string").alias(ARTIST),
        TOTAL,
    )
    return tracks.unionByName(artists)


def check_listener_id(uid: str | None) -> str:
    """Reject a missing or empty listener id before any work is planned."""
    if uid is None or uid == "":
        raise ValueError("a listener id is required and must not be empty")
    return uid
