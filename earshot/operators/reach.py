"""How many different listeners an artist reached, from small daily sketches.

A sketch sums up a set of listeners in a few kilobytes at most. Sketches of
several days merge into that of the whole period, and a listener who appears
on several days, or a day that is added twice, counts once. Any period can so
be answered from the stored days, without the plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.calendar import day_of
from earshot.schemas import ARTIST, END_TIME, USER

# 2^14 registers: a standard error of 0.8%, and exact counts for small sets.
SKETCH_BITS = 14
SKETCHES = f"{ARTIST} string, day date, sketch binary"


def daily_listeners(plays: DataFrame) -> DataFrame:
    """One sketch of the listeners per artist and day; plays without either are left out."""
    dated = plays.where(F.col(ARTIST).isNotNull() & F.col(END_TIME).isNotNull())
    return dated.groupBy(ARTIST, day_of(F.col(END_TIME)).alias("day")).agg(
        F.hll_sketch_agg(USER, SKETCH_BITS).alias("sketch")
    )


def merge_days(sketches: DataFrame) -> DataFrame:
    """One sketch per artist and day, from several."""
    return sketches.groupBy(ARTIST, "day").agg(F.hll_union_agg("sketch").alias("sketch"))


def monthly_reach(sketches: DataFrame) -> DataFrame:
    """Listeners per artist and month, estimated from the daily sketches alone."""
    month = F.trunc("day", "month").alias("month")
    return sketches.groupBy(ARTIST, month).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"))


def reach_errors(plays: DataFrame, reach: DataFrame) -> DataFrame:
    """Estimates beside the exact numbers: ``listeners``, ``exact`` and ``error``, a share of the exact number."""
    month = F.trunc(day_of(F.col(END_TIME)), "month").alias("month")
    heard = plays.where(F.col(ARTIST).isNotNull() & F.col(END_TIME).isNotNull()).select(ARTIST, month, USER).distinct()
    exact = heard.groupBy(ARTIST, "month").agg(F.count(F.lit(1)).alias("exact"))
    error = F.abs(F.col("listeners") - F.col("exact")) / F.col("exact")
    return reach.join(exact, [ARTIST, "month"]).withColumn("error", error)
