"""Queries that enrich rankings from the artist and track catalogs and profiles.

Enrichment happens after the top-k cut, so only k rows per listener are
joined to the catalog indexes, and it never changes the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import display
from earshot.operators import enrich, ranking, totals
from earshot.operators.reports import decode_report
from earshot.plans import plays as P
from earshot.plans import reports
from earshot.schemas import ARTIST, RANK, TOTAL, TRACK, USER
from earshot.session import staged
from earshot.sources.tables import (
    ARTIST_CATALOG,
    LISTENER_PROFILES,
    TRACK_CATALOG,
    read_table,
)


def _artist_index(spark: SparkSession, root: str) -> DataFrame:
    return staged(enrich.artist_index(read_table(spark, root, ARTIST_CATALOG)), "artist-index")


def _track_index(spark: SparkSession, root: str) -> DataFrame:
    return staged(enrich.track_index(read_table(spark, root, TRACK_CATALOG)), "track-index")


def artist_match_index(spark: SparkSession, root: str) -> DataFrame:
    """One best artist record per normalised name: the index enrichment joins to."""
    return enrich.artist_index(read_table(spark, root, ARTIST_CATALOG)).select(
        "match_key", "id", "name", "popularity"
    )


def track_match_index(spark: SparkSession, root: str) -> DataFrame:
    """One best track record per normalised (title, main artist) pair."""
    return enrich.track_index(read_table(spark, root, TRACK_CATALOG)).select(
        "title_key", "artist_key", "id", "name", "popularity"
    )


def enrich_artists(spark: SparkSession, root: str, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
    """Each listener's top artists with the best catalog record; misses keep NULLs."""
    index = _artist_index(spark, root)
    return enrich.enrich_artists(P.top_artists(spark, root, k), index)


def enrich_tracks(spark: SparkSession, root: str, k: int = ranking.DEFAULT_TOP_K) -> DataFrame:
    """Each listener's top tracks with the best catalog record for title and main artist."""
    index = _track_index(spark, root)
    return enrich.enrich_tracks(P.top_tracks(spark, root, k), index)


def _enriched_both(spark: SparkSession, root: str, k: int = ranking.DEFAULT_TOP_K):
    """Enriched top tracks and top artists from one decode of the messages."""
    tracks = staged(P.track_totals(spark, root), "track-totals")
    artists = totals.artist_totals_from_tracks(tracks)
    return (
        enrich.enrich_tracks(
            ranking.top_tracks(tracks, k),
            _track_index(spark, root),
        ),
        enrich.enrich_artists(
            ranking.top_artists(artists, k),
            _artist_index(spark, root),
        ),
    )


def genre_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog artist's genres as one display label, each word capitalised."""
    return read_table(spark, root, ARTIST_CATALOG).select(
        "id", display.genre_label(F.col("genres")).alias("genre_label")
    )


def artist_credits(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog track's credited artist names as one display string."""
    return read_table(spark, root, TRACK_CATALOG).select(
        "id", display.artist_credits(F.col("artists")).alias("credits")
    )


def _image_columns(images) -> list:
    image = display.first_image(images)
    return [image["url"].alias("url"), image["width"].alias("width"), image["height"].alias("height")]


def primary_image(spark: SparkSession, root: str) -> DataFrame:
    """The first image of every artist and every track's album, sizes defaulted to 300."""
    artists = read_table(spark, root, ARTIST_CATALOG).select(
        F.lit("artist").alias("kind"), "id", *_image_columns(F.col("images"))
    )
    albums = read_table(spark, root, TRACK_CATALOG).select(
        F.lit("album").alias("kind"), "id", *_image_columns(F.col("album.images"))
    )
    return artists.unionByName(albums)


def _hours(df: DataFrame) -> list:
    hours = display.rounded_hours(F.col(TOTAL))
    return [hours.alias("hours"), display.hours_unit(hours).alias("hours_unit")]


def listener_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's genres ranked by time played, from the catalog records of their artists."""
    artists = P.artist_totals(spark, root)
    return enrich.listener_genres(artists, _artist_index(spark, root))


def artist_rows(rows: DataFrame) -> DataFrame:
    """Display rows of enriched artists: rounded hours, genre label and image of the match."""
    image = display.first_image(F.col("images"))
    return rows.select(
        USER,
        RANK,
        ARTIST,
        TOTAL,
        *_hours(rows),
        F.when(
            F.col("artist_id").isNotNull(), display.genre_label(F.col("genres"))
        ).alias("genre_label"),
        image["url"].alias("image_url"),
        image["width"].alias("image_width"),
        image["height"].alias("image_height"),
    )


def track_rows(rows: DataFrame) -> DataFrame:
    """Display rows of enriched tracks: rounded hours, artist credits and album image."""
    image = display.first_image(F.col("album_images"))
    return rows.select(
        USER,
        RANK,
        TRACK,
        ARTIST,
        TOTAL,
        *_hours(rows),
        F.when(
            F.col("track_id").isNotNull(), display.artist_credits(F.col("artists"))
        ).alias("credits"),
        image["url"].alias("image_url"),
        image["width"].alias("image_width"),
        image["height"].alias("image_height"),
    )


def enriched_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Display rows for each listener's top artists."""
    return artist_rows(enrich_artists(spark, root))


def enriched_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Display rows for each listener's top tracks."""
    return track_rows(enrich_tracks(spark, root))


def _entries(pages: DataFrame, column: str) -> DataFrame:
    return pages.select(USER, F.explode(column).alias("entry")).select(USER, "entry.*")


def _listed(rows: DataFrame, name: str) -> DataFrame:
    fields = F.struct(*[c for c in rows.columns if c not in (USER, "image_width", "image_height")])
    return rows.groupBy(USER).agg(F.array_sort(F.collect_list(fields)).alias(name))


def results_page_job(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = reports.AS_OF,
    ttl: int = reports.TTL_SECONDS,
    state: str | None = None,
) -> DataFrame:
    """All that a results page shows per requested listener, from stored or newly computed reports.

    A report's lists hold about k entries, so they are taken apart, enriched
    from the catalogs as rows, and put together again in rank order.
    """
    answered = reports.listener_report_job(spark, root, as_of, ttl, state)
    pages = staged(decode_report(answered, ["display_name"], skip=False), "report-pages")
    artists = artist_rows(enrich.enrich_artists(_entries(pages, "top_artists"), _artist_index(spark, root)))
    tracks = track_rows(enrich.enrich_tracks(_entries(pages, "top_tracks"), _track_index(spark, root)))
    artists, tracks = _listed(artists, "artists"), _listed(tracks, "tracks")
    return (
        pages.join(artists, USER, "left")
        .join(tracks, USER, "left")
        .select(
            USER,
            "display_name",
            TOTAL,
            display.total_hours(F.col(TOTAL)).alias("hours"),
            display.total_days(F.col(TOTAL)).alias("days"),
            F.coalesce("artists", F.array().cast(artists.schema["artists"].dataType)).alias("artists"),
            F.coalesce("tracks", F.array().cast(tracks.schema["tracks"].dataType)).alias("tracks"),
        )
    )


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per listener, how many top tracks and top artists found a catalog record."""
    enriched_tracks, enriched_artists = _enriched_both(spark, root)
    tracks = enriched_tracks.groupBy(USER).agg(
        F.count(F.lit(1)).alias("top_tracks"), F.count("track_id").alias("tracks_matched")
    )
    artists = enriched_artists.groupBy(USER).agg(
        F.count(F.lit(1)).alias("top_artists"), F.count("artist_id").alias("artists_matched")
    )
    return tracks.join(artists, USER, "full").select(
        USER,
        F.coalesce("top_tracks", F.lit(0)).cast("long").alias("top_tracks"),
        F.coalesce("tracks_matched", F.lit(0)).cast("long").alias("tracks_matched"),
        F.coalesce("top_artists", F.lit(0)).cast("long").alias("top_artists"),
        F.coalesce("artists_matched", F.lit(0)).cast("long").alias("artists_matched"),
    )


def listener_overview(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per listener: name, favourite track and artist, total time."""
    tracks = staged(P.track_totals(spark, root), "track-totals")
    artists = totals.artist_totals_from_tracks(tracks)
    listeners = totals.listener_totals_from_artists(artists)
    favourite = ranking.favourites(tracks, artists)
    profiles = read_table(spark, root, LISTENER_PROFILES).select(USER, "display_name")
    return (
        P.hours_and_days(listeners)
        .join(favourite, USER, "left")
        .join(profiles, USER, "left")
        .select(
            USER,
            "display_name",
            F.col(TRACK).alias("favourite_track"),
            F.col("track_artist").alias("favourite_track_artist"),
            F.col(ARTIST).alias("favourite_artist"),
            TOTAL,
            "hours",
            "days",
        )
    )
