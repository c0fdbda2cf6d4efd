"""Listening by hour, day, month and year, and favourites that have fallen silent.

Dates are those written in the messages: event times are read as UTC and cut
to days in UTC, whatever the session's time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators import ranking
from earshot.schemas import ARTIST, END_TIME, MS, RANK, TOTAL, TRACK, USER

DAY_SECONDS = 86_400
LAST_PLAYED = "last_played"
QUIET_DAYS = 180
ROLLING_DAYS = 28


def day_of(time: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int"))


def daily_listening(plays: DataFrame) -> DataFrame:
    """Time played per listener and day; plays without a valid time share a NULL day."""
    return plays.groupBy(USER, day_of(F.col(END_TIME)).alias("day")).agg(F.sum(MS).alias(TOTAL))


def rolling_listening(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Time played in the ``days`` calendar days up to each day with plays, from ``daily_listening``.

    The frame moves by dates, not rows, so days without plays take up their place.
    """
    number = F.unix_date("day")
    recent = Window.partitionBy(USER).orderBy(number).rangeBetween(1 - days, 0)
    return daily.where(F.col("day").isNotNull()).select(USER, "day", F.sum(TOTAL).over(recent).alias(TOTAL))


def listening_hours(plays: DataFrame) -> DataFrame:
    """Time played by hour of the day, per listener and month, and the change from the month before.

    Both are maps from hour to milliseconds. Unknown durations count as 0. A
    month before without plays, or an hour missing on one side, counts as 0.
    """
    dated = plays.where(F.col(END_TIME).isNotNull())
    hour = F.floor(F.pmod(F.unix_seconds(END_TIME), F.lit(DAY_SECONDS)) / 3600).cast("int").alias("hour")
    month = F.trunc(day_of(F.col(END_TIME)), "month").alias("month")
    hours = dated.groupBy(USER, month, hour).agg(F.coalesce(F.sum(MS), F.lit(0)).alias("ms"))
    months = hours.groupBy(USER, "month").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "ms"))).alias("ms_by_hour")
    )
    in_order = Window.partitionBy(USER).orderBy("month")
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)
    before = F.when(follows, F.lag("ms_by_hour").over(in_order))
    nothing = F.create_map().cast("map<int,bigint>")
    change = F.map_zip_with(
        "ms_by_hour",
        F.coalesce("before", nothing),
        lambda hour, now, then: F.coalesce(now, F.lit(0)) - F.coalesce(then, F.lit(0)),
    )
    return months.withColumn("before", before).select(USER, "month", "ms_by_hour", change.alias("change_by_hour"))


def _best(*order: tuple[str, Column]) -> Column:
    """The smallest struct of the named values, each with NULL last, in a group."""
    fields = [part for name, value in order for part in (value.isNull().alias(f"no_{name}"), value.alias(name))]
    return F.min(F.struct(*fields))


def yearly_recap(plays: DataFrame) -> DataFrame:
    """One row per listener and year: time, favourites, and artists old and new.

    Plays are summed per track, the tracks per artist and the artists per year,
    so everything comes from one pass. Each level hands on its best entry as
    the smallest ranking key, and no listener's list is ever collected.
    """
    dated = plays.where(F.col(END_TIME).isNotNull())
    tracks = dated.groupBy(USER, F.year(day_of(F.col(END_TIME))).alias("year"), TRACK, ARTIST).agg(
        F.sum(MS).alias(TOTAL)
    )
    most, track, artist = ("ms", -F.col(TOTAL)), (TRACK, F.col(TRACK)), (ARTIST, F.col(ARTIST))
    artists = tracks.groupBy(USER, "year", ARTIST).agg(
        F.sum(TOTAL).alias(TOTAL), _best(most, track, artist).alias("track")
    )
    return (
        artists.withColumn("first_year", F.min("year").over(Window.partitionBy(USER, ARTIST)))
        .groupBy(USER, "year")
        .agg(
            F.sum(TOTAL).alias(TOTAL),
            F.count(ARTIST).alias("artists"),
            F.count_if(F.col(ARTIST).isNotNull() & (F.col("year") == F.col("first_year"))).alias("new_artists"),
            F.min("track").alias("track"),
            _best(most, artist).alias("artist"),
        )
        .select(
            USER,
            "year",
            TOTAL,
            "artists",
            "new_artists",
            F.col(f"track.{TRACK}").alias("top_track"),
            F.col(f"track.{ARTIST}").alias("top_track_artist"),
            F.col(f"artist.{ARTIST}").alias("top_artist"),
        )
    )


def last_plays(plays: DataFrame) -> DataFrame:
    """Track totals with the newest time each track was played."""
    return plays.groupBy(USER, TRACK, ARTIST).agg(F.sum(MS).alias(TOTAL), F.max(END_TIME).alias(LAST_PLAYED))


def forgotten_favourites(
    tracks: DataFrame, quiet_days: int = QUIET_DAYS, k: int = ranking.DEFAULT_TOP_K
) -> DataFrame:
    """Each listener's k most-played tracks not played in the ``quiet_days`` before their newest play.

    ``tracks`` comes from ``last_plays``. Tracks without a dated play never count.
    """
    newest = tracks.groupBy(USER).agg(F.max(LAST_PLAYED).alias("newest"))
    silence = F.unix_micros("newest") - F.unix_micros(LAST_PLAYED)
    forgotten = tracks.join(newest, USER).where(silence > quiet_days * DAY_SECONDS * 1_000_000)
    return ranking.rank_within_listener(forgotten, ranking.track_order(), k).select(
        USER, RANK, TRACK, ARTIST, TOTAL, LAST_PLAYED
    )
