"""Enrichment of ranked lists from catalog tables.

The catalog is first reduced to one best record per normalised match key
(highest popularity, NULL lowest, then smallest id) with ``min_by``, a plain
hash aggregation with map-side combining. The ranked lists (at most k rows per
listener) are then left-joined to that index, so enrichment never changes the
row count and always keeps the played names.

No join is hinted: Spark broadcasts the index when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks it at
run time) and shuffles both sides otherwise. The plans write the index first: a
shuffle then lies directly under both sides, which lets adaptive execution
split the rows of a very popular artist over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.ranking import rank_within_listener
from earshot.schemas import ARTIST, RANK, TOTAL, TRACK, USER

# Unicode's white space, which is removed around a name before matching.
_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def match_key(name: Column) -> Column:
    """Name with outer white space removed, then lower-cased."""
    return F.lower(F.trim(name, F.lit(_SPACE)))


def _best_first():
    """Sort key under which the best catalog record is the smallest."""
    return F.struct(
        F.col("popularity").isNull(), F.negative(F.col("popularity")), F.col("id")
    )


def artist_index(catalog: DataFrame) -> DataFrame:
    """One best artist record per match key of its name."""
    best = F.min_by(
        F.struct("id", "name", "popularity", "genres", "images"), _best_first()
    )
    return (
        catalog.withColumn("match_key", match_key(F.col("name")))
        .groupBy("match_key")
        .agg(best.alias("best"))
        .select("match_key", "best.*")
    )


def track_index(catalog: DataFrame) -> DataFrame:
    """One best track record per (title key, main-artist key)."""
    best = F.min_by(
        F.struct("id", "name", "popularity", "album", "artists"), _best_first()
    )
    return (
        catalog.withColumn("title_key", match_key(F.col("name")))
        .withColumn("artist_key", match_key(F.get(F.col("artists"), 0)["name"]))
        .groupBy("title_key", "artist_key")
        .agg(best.alias("best"))
        .select("title_key", "artist_key", "best.*")
    )


def enrich_artists(top: DataFrame, index: DataFrame) -> DataFrame:
    """Attach the best catalog artist to each ranked artist; misses keep NULLs."""
    idx = index.select(
        "match_key",
        F.col("id").alias("artist_id"),
        F.col("name").alias("catalog_name"),
        "popularity",
        "genres",
        "images",
    )
    return (
        top.withColumn("match_key", match_key(F.col(ARTIST)))
        .join(idx, "match_key", "left")
        .select(
            USER, RANK, ARTIST, TOTAL, "artist_id", "catalog_name", "popularity",
            "genres", "images",
        )
    )


def enrich_tracks(top: DataFrame, index: DataFrame) -> DataFrame:
    """Attach the best catalog track (matched on title and main artist)."""
    idx = index.select(
        "title_key",
        "artist_key",
        F.col("id").alias("track_id"),
        F.col("album.name").alias("album_name"),
        F.col("album.images").alias("album_images"),
        "artists",
    )
    return (
        top.withColumn("title_key", match_key(F.col(TRACK)))
        .withColumn("artist_key", match_key(F.col(ARTIST)))
        .join(idx, ["title_key", "artist_key"], "left")
        .select(
            USER, RANK, TRACK, ARTIST, TOTAL, "track_id", "album_name",
            "album_images", "artists",
        )
    )


def listener_genres(artist_totals: DataFrame, index: DataFrame) -> DataFrame:
    """Each listener's time per genre, ranked; an artist's time counts for each of its genres."""
    genres = index.select("match_key", F.array_distinct(F.array_compact("genres")).alias("genres"))
    per_genre = (
        artist_totals.withColumn("match_key", match_key(F.col(ARTIST)))
        .join(genres, "match_key")
        .select(USER, F.explode("genres").alias("genre"), TOTAL)
        .groupBy(USER, "genre")
        .agg(F.sum(TOTAL).alias(TOTAL))
    )
    order = [F.col(TOTAL).desc_nulls_last(), F.col("genre")]
    return rank_within_listener(per_genre, order, None).select(USER, RANK, "genre", TOTAL)


def profile_names(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """The analysed listener's display name and country, NULL without a profile."""
    return reports.select(USER).join(
        profiles.select(USER, "display_name", "country"), USER, "left"
    )
