"""Comparing result snapshots over time.

A snapshot is a total table over the messages that had arrived by some cut-off
(broker time). Instead of materialising each snapshot and comparing them, both
operators compute every snapshot they need in one aggregation with conditional
sums, then compare per listener. Nothing is ordered or hashed, so row order
never matters and the comparison is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.schemas import ARTIST, MS, TRACK, USER


def _before(cutoff: dt.datetime):
    return F.col("broker_time") < F.lit(cutoff)


def snapshot_compare(
    plays: DataFrame, cutoff_a: dt.datetime, cutoff_b: dt.datetime
) -> DataFrame:
    """Per listener: row counts of two track-total snapshots and whether they match.

    ``plays`` needs ``broker_time`` besides the play fields. Snapshot x holds
    the track totals of plays that arrived before ``cutoff_x``. Equal means the
    same set of (track, artist, total) rows, NULLs equal; a listener present on
    one side only is never equal.
    """
    in_a, in_b = _before(cutoff_a), _before(cutoff_b)
    per_track = plays.where(in_a | in_b).groupBy(USER, TRACK, ARTIST).agg(
        F.count(F.when(in_a, 1)).alias("n_a"),
        F.count(F.when(in_b, 1)).alias("n_b"),
        F.sum(F.when(in_a, F.col(MS))).alias("t_a"),
        F.sum(F.when(in_b, F.col(MS))).alias("t_b"),
    )
    same_row = (
        ((F.col("n_a") > 0) == (F.col("n_b") > 0)) & F.col("t_a").eqNullSafe(F.col("t_b"))
    )
    return (
        per_track.groupBy(USER)
        .agg(
            F.count(F.when(F.col("n_a") > 0, 1)).alias("rows_a"),
            F.count(F.when(F.col("n_b") > 0, 1)).alias("rows_b"),
            F.bool_and(same_row).alias("same"),
        )
        .select(
            USER,
            "rows_a",
            "rows_b",
            ((F.col("rows_a") > 0) & (F.col("rows_b") > 0) & F.col("same")).alias("equal"),
        )
    )


def settled_snapshots(
    plays: DataFrame, start: dt.datetime, polls: int = 31, lookback: int = 6
) -> DataFrame:
    """Per listener, the first poll whose total equals the one ``lookback`` polls earlier.

    Poll p sees plays that arrived before ``start + p days``. A snapshot is
    empty when it holds no play; the first poll p >= lookback + 1 whose
    snapshot and snapshot p - lookback are both non-empty with equal totals
    (NULL equal to NULL) is returned, or NULL. A play without a time of
    arrival is in no snapshot.

    Plays are first reduced to one row per listener and arrival day (at most
    polls + 1 rows per listener, however active), then the running snapshots
    are evaluated with array functions inside one row per listener.
    """
    day = F.floor(
        (F.unix_micros(F.col("broker_time")) - F.unix_micros(F.lit(start)))
        / F.lit(86_400_000_000)
    ).cast("int")
    daily = (
        plays.select(USER, MS, F.least(F.greatest(F.coalesce(day, F.lit(polls)), F.lit(-1)), F.lit(polls)).alias("day"))
        .groupBy(USER, "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(MS).alias("n_ms"),
            F.coalesce(F.sum(MS), F.lit(0)).alias("ms"),
        )
    )
    per_user = daily.groupBy(USER).agg(
        F.collect_list(F.struct("day", "n", "n_ms", "ms")).alias("days")
    )

    def snapshot(p):
        seen = F.filter("days", lambda d: d["day"] < p)
        n = F.aggregate(seen, F.lit(0).cast("long"), lambda acc, d: acc + d["n"])
        n_ms = F.aggregate(seen, F.lit(0).cast("long"), lambda acc, d: acc + d["n_ms"])
        ms = F.aggregate(seen, F.lit(0).cast("long"), lambda acc, d: acc + d["ms"])
        return F.struct(
            (n > 0).alias("filled"), F.when(n_ms > 0, ms).alias("total")
        )

    snaps = F.transform(F.sequence(F.lit(1), F.lit(polls)), snapshot)
    settled = F.filter(
        F.sequence(F.lit(lookback + 1), F.lit(polls)),
        lambda p: F.get(F.col("snaps"), p - 1)["filled"]
        & F.get(F.col("snaps"), p - 1 - lookback)["filled"]
        & F.get(F.col("snaps"), p - 1)["total"].eqNullSafe(
            F.get(F.col("snaps"), p - 1 - lookback)["total"]
        ),
    )
    return per_user.select(USER, snaps.alias("snaps")).select(
        USER, F.get(settled, 0).cast("int").alias("settled_poll")
    )
