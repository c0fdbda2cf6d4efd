"""Checks on uploaded exports: periods that overlap, and plays that never reached the topic or came twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.decode import PLAY, parse_end_time
from earshot.operators.calendar import DAY_SECONDS
from earshot.schemas import END_TIME_TEXT, USER

BIN_DAYS = 30


def export_periods(plays: DataFrame) -> DataFrame:
    """First and last valid time of every export file with an owner; files without one are left out."""
    time = parse_end_time(F.col(END_TIME_TEXT))
    timed = plays.where(F.col(USER).isNotNull()).select("file_id", USER, time.alias("time"))
    periods = timed.groupBy("file_id", USER).agg(F.min("time").alias("starts"), F.max("time").alias("ends"))
    return periods.where(F.col("starts").isNotNull())


def _bin(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / (BIN_DAYS * DAY_SECONDS))


def overlapping_periods(periods: DataFrame) -> DataFrame:
    """Pairs of files of one listener whose periods share at least an instant.

    Each period is listed under every stretch of ``BIN_DAYS`` days it touches,
    and only files listed together are compared. A pair counts in the stretch
    in which its overlap starts, so it comes out once.
    """
    binned = periods.withColumn("bin", F.explode(F.sequence(_bin(F.col("starts")), _bin(F.col("ends")))))
    a, b = binned.alias("a"), binned.alias("b")
    start, end = F.greatest("a.starts", "b.starts"), F.least("a.ends", "b.ends")
    together = (F.col(f"a.{USER}") == F.col(f"b.{USER}")) & (F.col("a.bin") == F.col("b.bin"))
    pairs = a.join(b, together & (F.col("a.file_id") < F.col("b.file_id")) & (start <= end) & (_bin(start) == F.col("a.bin")))
    return pairs.select(
        F.col(f"a.{USER}").alias(USER),
        F.col("a.file_id").alias("file_a"),
        F.col("b.file_id").alias("file_b"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
    )


def reconcile(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct plays whose number of copies differs between two sets of plays, with both numbers.

    NULL equals NULL. Copies are counted before the shuffle, so a play that was
    sent a million times costs no more than another.
    """
    here, absent = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = expected.select(*PLAY, here.alias("expected"), absent.alias("found")).unionByName(
        found.select(*PLAY, absent.alias("expected"), here.alias("found"))
    )
    copies = both.groupBy(*PLAY).agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    return copies.where(F.col("expected") != F.col("found"))
