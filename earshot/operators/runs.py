"""Listening sessions and streaks: runs of plays with no long gap between them.

Runs are mergeable. The runs of any two sets of plays, merged, are those of
both sets together, whatever was missing between them. So a table is summed up
in parallel, and a stream adds the runs of each micro-batch to those it has,
with the same result.

A listener's runs lie apart from each other, at most 48 sessions or half a
streak a day, so merging stays small however many plays there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.calendar import day_of
from earshot.schemas import END_TIME, MS, TOTAL, USER

SESSION_GAP = "INTERVAL 30 MINUTES"


def _merge(
    parts: DataFrame, keys: list[str], start: str, end: str, reach: Callable[[Column], Column], *sums: str
) -> DataFrame:
    """Join the parts of each key that begin no later than ``reach`` of the end of all parts before them."""
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col(start) <= reach(before), 0).otherwise(1)
    numbered = parts.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    return (
        numbered.groupBy(*keys, "run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *[F.sum(name).alias(name) for name in sums])
        .select(USER, start, end, *sums)
    )


def _merge_sessions(parts: DataFrame, keys: list[str]) -> DataFrame:
    return _merge(parts, keys, "session_start", "session_end", lambda end: end + F.expr(SESSION_GAP), "plays", TOTAL)


def merge_sessions(parts: DataFrame) -> DataFrame:
    """The sessions of all plays that ``parts``, sessions of some of them each, were made from."""
    return _merge_sessions(parts, [USER])


def sessions(plays: DataFrame) -> DataFrame:
    """Each listener's sessions: plays that end at most 30 minutes apart, with their number and time.

    Plays without a time belong to none. Plays that end together are combined
    first, then those of a day, so a listener with a large share of all plays
    is spread over their days.
    """
    moments = plays.where(F.col(END_TIME).isNotNull()).groupBy(USER, END_TIME)
    moments = moments.agg(F.count(F.lit(1)).alias("plays"), F.sum(MS).alias(TOTAL))
    single = moments.select(
        USER,
        day_of(F.col(END_TIME)).alias("day"),
        F.col(END_TIME).alias("session_start"),
        F.col(END_TIME).alias("session_end"),
        "plays",
        TOTAL,
    )
    return merge_sessions(_merge_sessions(single, [USER, "day"]))


def merge_streaks(parts: DataFrame) -> DataFrame:
    """The streaks of all plays that ``parts``, streaks of some of them each, were made from."""
    return _merge(parts, [USER], "first_day", "last_day", lambda end: F.date_add(end, 1))


def streaks(plays: DataFrame) -> DataFrame:
    """Each listener's runs of consecutive days with at least one play: first and last day."""
    days = plays.where(F.col(END_TIME).isNotNull()).select(USER, day_of(F.col(END_TIME)).alias("first_day")).distinct()
    return merge_streaks(days.withColumn("last_day", F.col("first_day")))


def ended_streaks(found: DataFrame) -> DataFrame:
    """Streaks with their number of days, and whether they are over.

    A streak is over when a whole day has passed without the listener, as the
    newest day on which anybody listened shows.
    """
    newest = found.agg(F.max("last_day")).first()[0]
    return found.select(
        USER,
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"),
        (F.date_add("last_day", 2) <= F.lit(newest)).alias("ended"),
    )
