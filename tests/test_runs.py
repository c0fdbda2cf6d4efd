"""Sessions, streaks, rolling time, hours of the day and artist reach on a few invented plays."""

from __future__ import annotations

import datetime as dt

import pytest

from earshot.functions import decode
from earshot.operators import calendar, reach, runs
from earshot.plans import plays as P
from earshot.schemas import MESSAGE_SCHEMA
from earshot.sources.store import VersionedStore
from earshot.streaming import queries as Q
from helpers import message_rows, messages, play
from oracle import spark_rows

UTC = dt.timezone.utc
DAY = dt.date


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def decoded(spark, values):
    return decode.plays(messages(spark, values))


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


SESSION_PLAYS = [
    play("u", "2024-01-01 10:00", "A", "t", 5),
    play("u", "2024-01-01 10:30", "A", "t", None),  # exactly 30 minutes later: the same session
    play("u", "2024-01-01T11:00:01", "A", "t", 7),  # one second too late
    play("u", "2024-01-01 23:50", "A", "t", None),
    play("u", "2024-01-02 00:10", "A", "t", None),  # past midnight
    play("u", "not a time", "A", "t", 1000),
    play("v", "2024-01-01 10:10", "A", "t", 1),
    play("v", "2024-01-01 10:10", "A", "t", 1),
]
SESSIONS = [
    ("u", at("2024-01-01 10:00"), at("2024-01-01 10:30"), 2, 5),
    ("u", at("2024-01-01 11:00:01"), at("2024-01-01 11:00:01"), 1, 7),
    ("u", at("2024-01-01 23:50"), at("2024-01-02 00:10"), 2, None),
    ("v", at("2024-01-01 10:10"), at("2024-01-01 10:10"), 2, 2),
]


def test_sessions(spark):
    assert rows(runs.sessions(decoded(spark, SESSION_PLAYS))) == SESSIONS


def write_files(spark, folder, batches):
    """Message files that arrive one after the other."""
    first = 0
    for number, values in enumerate(batches):
        moved = [(first + a, b, first + c, *rest) for a, b, c, *rest in message_rows(values)]
        first += len(moved)
        spark.createDataFrame(moved, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_late_play_merges_two_sessions_of_the_stream(spark, work, monkeypatch):
    times = ["10:00", "11:00", "10:30", "12:00"]
    batches = [[play("u", f"2024-01-01 {time}", "A", "t", 1)] for time in times]
    write_files(spark, f"{work}/in/play_messages.parquet", batches)
    monkeypatch.setattr(Q, "MAX_FILES", 1)
    read = Q._messages
    monkeypatch.setattr(Q, "_messages", lambda spark, root: read(spark, root, 1))
    found = rows(Q.stream_sessions(spark, f"{work}/in", f"{work}/state"))
    assert found == [
        ("u", at("2024-01-01 10:00"), at("2024-01-01 11:00"), 3, 3),
        ("u", at("2024-01-01 12:00"), at("2024-01-01 12:00"), 1, 1),
    ]
    parts = VersionedStore(f"{work}/state/serving").commit(spark).parts["sessions"]
    assert len(parts) == 4
    # A restart finds nothing new and changes nothing.
    assert rows(Q.stream_sessions(spark, f"{work}/in", f"{work}/state")) == found


def test_stream_and_table_give_the_same_sessions(spark, small_root, odd_root, work):
    for root in (small_root, odd_root):
        name = root.rsplit("/", 1)[1]
        assert spark_rows(Q.stream_sessions(spark, root, f"{work}/{name}")) == spark_rows(P.listening_sessions(spark, root))


def test_streaks_join_when_a_gap_is_filled(spark, work, monkeypatch):
    days = ["u 01", "u 02", "u 04", "v 07", "u 03", "u 06", "w 05"]
    batches = [[play(d[0], f"2024-03-{d[2:]} 23:59", "A", "t", 0)] for d in days]
    write_files(spark, f"{work}/in/play_messages.parquet", batches)
    read = Q._messages
    monkeypatch.setattr(Q, "_messages", lambda spark, root: read(spark, root, 3))
    found = rows(Q.listening_streaks(spark, f"{work}/in", f"{work}/state"))
    assert found == [
        ("u", DAY(2024, 3, 1), DAY(2024, 3, 4), 4, True),
        ("u", DAY(2024, 3, 6), DAY(2024, 3, 6), 1, False),
        ("v", DAY(2024, 3, 7), DAY(2024, 3, 7), 1, False),
        ("w", DAY(2024, 3, 5), DAY(2024, 3, 5), 1, True),
    ]


def test_rolling_time_counts_days_not_rows(spark):
    values = [("2024-01-01", 1), ("2024-01-28", 10), ("2024-01-29", 100), ("2024-03-01", None)]
    plays = decoded(spark, [play("u", f"{day} 12:00", "A", "t", ms) for day, ms in values] + [play("u", None, "A", "t", 7)])
    found = rows(calendar.rolling_listening(calendar.daily_listening(plays)))
    assert found == [
        ("u", DAY(2024, 1, 1), 1),
        ("u", DAY(2024, 1, 28), 11),
        ("u", DAY(2024, 1, 29), 110),
        ("u", DAY(2024, 3, 1), None),
    ]


def test_hours_and_their_change(spark):
    values = [("2024-01-05 23:59", 5), ("2024-01-06 00:00", 3), ("2024-02-01 23:00", 1), ("2024-02-01 07:00", None), ("2024-04-01 23:00", 2)]
    found = calendar.listening_hours(decoded(spark, [play("u", time, "A", "t", ms) for time, ms in values]))
    assert [tuple(r)[1:] for r in found.orderBy("month").collect()] == [
        (DAY(2024, 1, 1), {23: 5, 0: 3}, {23: 5, 0: 3}),
        (DAY(2024, 2, 1), {23: 1, 7: 0}, {23: -4, 7: 0, 0: -3}),
        (DAY(2024, 4, 1), {23: 2}, {23: 2}),
    ]


def test_reach_counts_a_listener_once_a_month(spark):
    """Thousands of listeners, most of them on several days, and one day added twice."""
    plays = spark.range(60_000).selectExpr(
        "concat('u', id % 20000) AS user_id",
        "'A' AS artist_name",
        "timestamp '2024-01-01 00:00:00' + make_interval(0, 0, 0, int(id % 27)) AS end_time",
    )
    few = decoded(spark, [play(u, "2024-01-31 23:59", "b", "t", 0) for u in ("u", "v", "u")] + [play("u", None, "b", "t", 1)])
    sketches = reach.daily_listeners(plays.unionByName(few.select(*plays.columns)))
    twice = sketches.unionByName(sketches.where("day = date '2024-01-03'"))
    assert reach.merge_days(twice).count() == 28
    found = {r.artist_name: r for r in reach.reach_errors(plays.unionByName(few.select(*plays.columns)), reach.monthly_reach(twice)).collect()}
    assert (found["b"].listeners, found["b"].exact) == (2, 2)
    assert found["A"].exact == 20_000 and found["A"].error < 0.05


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reach_stays_within_its_error(spark, small_root, odd_root, which, work):
    P.artist_reach(spark, small_root if which == "small" else odd_root, work)
    errors = VersionedStore(f"{work}/audit").read(spark, "reach_errors")
    assert errors.count() > 0
    assert errors.where("abs(listeners - exact) > greatest(1, 0.05 * exact)").count() == 0
